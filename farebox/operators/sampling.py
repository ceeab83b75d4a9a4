"""Row samples for the analysis charts.

``seeded_sample`` is Spark's Bernoulli sample: cheap, but the rows it picks
change with partitioning. ``hash_sample`` keeps a row when the MD5 of its
content and a seed falls below the fraction, so the same rows are kept however
the table is split, and identical rows are kept or dropped together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.hashing import md5_unit, trip_key


def seeded_sample(df: DataFrame, fraction: float, seed: int, columns: Sequence[str] | None = None) -> DataFrame:
    """Project to ``columns`` (all when None), then a seeded sample without replacement."""
    if columns:
        df = df.select(*columns)
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def hash_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep rows whose MD5 content hash, as an unsigned 32-bit number, is below fraction * 2^32."""
    threshold = fraction * 2.0**32
    return df.where(md5_unit(trip_key(seed)) < F.lit(threshold))
