"""Mixing sources to target weights without repeating any source too often.

Each source is due a share of the mix by its weight. A source whose share would repeat it more
than the allowed number of times is held at that many, and what it leaves is shared among the
others by weight, until no source is above its limit. Documents are then taken in whole
repetitions, and a part of each source once more, in an order drawn from a seed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.common import cut, free_name
from farebox.llm.sharding import blocks_for
from farebox.operators.joins import bounded_broadcast


def numbered(df: DataFrame, order: Sequence[Column], into: str) -> DataFrame:
    """``df`` with the place of each row in ``order``, from 0, without gathering the rows in one task."""
    ordered = cut(df.orderBy(*order))
    # the id holds the partition above bit 33 and the row's place in the partition below
    ordered = ordered.withColumn("_id", F.monotonically_increasing_id())
    part = F.shiftright("_id", 33)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ordered.groupBy(part.alias("_part")).count().select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    return (
        ordered.withColumn("_part", part).join(F.broadcast(starts), "_part")  # a row for each partition
        .withColumn(into, F.col("_start") + F.col("_id").bitwiseAND((1 << 33) - 1)).drop("_id", "_part", "_start")
    )


def fill_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """``sources`` (with ``size`` and ``weight``) with ``target``: the share of ``budget`` each gets.

    No target exceeds ``max_epochs`` times its size. Each pass holds the sources above that
    limit there and shares the rest anew, so a few passes over the small table suffice.
    """
    cap, level = F.col("size") * max_epochs, -1.0
    while True:
        full = cap <= F.col("weight") * level
        held, open_ = sources.agg(F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))).first()
        if not open_:  # every source is at its limit
            return sources.withColumn("target", cap.cast("double"))
        raised = (budget - (held or 0.0)) / open_
        if raised <= level:
            return sources.withColumn("target", F.least(cap, F.col("weight") * level).cast("double"))
        level = raised


def mix_sources(
    docs: DataFrame,
    source: str,
    size: str,
    identity: Sequence[Column | str],
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 42,
) -> DataFrame:
    """``docs`` with ``source_size``, its source's ``target`` and ``copies``, how often the mix takes the row.

    Sources in code-point order, null last, weigh ``weights``, repeating; together they get ``share``
    times the sum of all sizes. Whole epochs take every document. The rest takes documents in an
    order drawn from the seed and ``identity``, the columns that tell rows apart, as long as half of the next one still
    fits; rows alike in them are taken together. So a source misses its target by half a document at
    most, and reruns agree. Documents of size 0 follow the same order. An empty table stays empty.
    """
    names = {k: free_name(docs, f"_{k}") for k in ("draw", "slice", "key", "edge", "before", "so_far", "whole", "extra", "more")}
    draw, slice_, key, edge, before, so_far, whole, extra, more = names.values()
    rows = docs.drop("source_size", "target", "copies")
    slices = blocks_for(rows.count())
    rows = rows.withColumn(draw, F.xxhash64(F.lit(seed), *identity)).withColumn(slice_, F.pmod(F.shiftrightunsigned(draw, 24), F.lit(slices)))

    sums = cut(rows.groupBy(F.col(source).alias(key), slice_).agg(F.sum(size).alias("size")))
    totals = sums.groupBy(key).agg(F.sum("size").alias("size"))
    places = numbered(totals, [F.col(key).asc_nulls_last()], "place")
    pattern = F.array(*(F.lit(float(w)) for w in weights))
    sources = cut(places.withColumn("weight", F.get(pattern, F.col("place") % len(weights))))
    total = sources.agg(F.sum("size")).first()[0] or 0
    sources = fill_targets(sources, share * total, max_epochs)
    sources = sources.withColumn("whole", F.when(F.col("size") > 0, F.floor(F.col("target") / F.col("size"))).otherwise(0))
    sources = sources.withColumn("extra", F.col("target") - F.col("whole") * F.col("size"))

    # the slice of the seeded order in which each source's extra words run out
    running = Window.partitionBy(key).orderBy(slice_)
    upto = sums.withColumn("upto", F.sum("size").over(running)).withColumnRenamed("size", "part")
    same = F.col(key).eqNullSafe(F.col("_of"))
    last = (
        upto.join(sources.select(F.col(key).alias("_of"), "extra"), same).where(F.col("upto") >= F.col("extra"))
        .groupBy(key).agg(F.min_by(F.struct(F.col(slice_).alias("slice"), (F.col("upto") - F.col("part")).alias("before")), slice_).alias("last"))
    )
    plan = cut(
        sources.withColumnRenamed(key, "_of").join(last, same, "left")
        .select(F.col("_of").alias(key), F.col("size").alias("source_size"), "target", F.col("whole").alias(whole), F.col("extra").alias(extra),
                F.coalesce("last.slice", F.lit(slices)).alias(edge), F.coalesce("last.before", F.lit(0)).alias(before))
    )
    found = rows.join(bounded_broadcast(plan), F.col(source).eqNullSafe(F.col(key)))
    inner, outer = found.where(F.col(slice_) == F.col(edge)), found.where(F.col(slice_) != F.col(edge))
    near = Window.partitionBy(key, slice_).orderBy(draw)
    inner = inner.withColumn(so_far, F.sum(size).over(near) + F.col(before))  # rows with the same draw are summed together
    peers = F.sum(size).over(Window.partitionBy(key, slice_, draw))
    inner = inner.withColumn(more, (F.col(so_far) - peers / 2 <= F.col(extra)) & (F.col(extra) > 0))
    outer = outer.withColumn(so_far, F.lit(None).cast("long")).withColumn(more, F.col(slice_) < F.col(edge))
    return inner.unionByName(outer).select(
        *(c for c in rows.columns if c not in (draw, slice_)), "source_size", "target", (F.col(whole) + F.col(more).cast("int")).cast("int").alias("copies")
    )
