"""A uniform shuffle into shards of equal row counts, with DataFrame operations only.

Rows fall into blocks. For each block the number of its rows that go to each shard is drawn
from the hypergeometric distribution, which is how a shuffle of the whole table would deal
them. Each block then orders its rows at random and deals them out by these counts, rows move
to their shards, and every shard puts its rows in random order again.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.common import free_name

# Rows that a task puts in order at once, until a table has MOST_BLOCKS times as many.
BLOCK_ROWS = 20_000
MOST_BLOCKS = 1 << 16


def blocks_for(rows: int) -> int:
    """A number of blocks, a power of two, that keeps them near BLOCK_ROWS rows each."""
    return min(MOST_BLOCKS, 1 << max(4, (max(1, rows) // BLOCK_ROWS).bit_length()))


def deal(block_rows: Sequence[int], shards: int, seed: int) -> list[list[int]]:
    """How many rows of each block go to each shard, as running totals along the shards.

    Shard sizes come out at most one apart; the first shards are the larger ones.
    """
    rng, total = np.random.default_rng(seed), sum(block_rows)
    left = np.array([total // shards + (s < total % shards) for s in range(shards)], dtype=np.int64)
    out = []
    for n in block_rows:
        # one shard after the other: its share of the block, given what the shards before it took
        drawn, rest, pool = [], n, int(left.sum())
        for room in left.tolist():
            pool -= room
            drawn.append(hypergeometric(rng, room, pool, rest))
            rest -= drawn[-1]
        left -= np.array(drawn, dtype=np.int64)
        out.append(np.cumsum(drawn).tolist())
    return out


def hypergeometric(rng: np.random.Generator, good: int, bad: int, n: int) -> int:
    """How many of ``n`` rows drawn from ``good + bad`` are good.

    Beyond a billion rows, where the generator stops, counts are drawn with replacement and
    accepted as often as makes the outcome that of drawing without: exact at every size.
    """
    if not n or not good:
        return 0
    if max(good, bad) < 10**9:
        return int(rng.hypergeometric(good, bad, n))
    total = good + bad
    if 2 * n > total:  # the rows left over are fewer
        return good - hypergeometric(rng, good, bad, total - n)

    def weight(k: int) -> float:
        """Log of how much likelier ``k`` is without replacement, up to a constant."""
        return log_distinct(good, k) + log_distinct(bad, n - k)

    likeliest = weight(min(good, n, max(0, n - bad, -(-good * (n - 1) // total))))
    while True:
        k = int(rng.binomial(n, good / total))
        if n - bad <= k <= good and math.log(1 - rng.random()) <= weight(k) - likeliest:
            return k


def log_distinct(rows: int, draws: int) -> float:
    """Log of the chance that ``draws`` rows drawn with replacement from ``rows`` all differ, by Stirling's series."""
    left = rows - draws
    if draws < 2 or left < 1000:
        return sum(math.log1p(-i / rows) for i in range(draws))
    return -(left + 0.5) * math.log1p(-draws / rows) - draws + (1 / rows - 1 / left) / 12


def as_table(df: DataFrame, rows: list[list[int]], index: str, values: str) -> DataFrame:
    """``rows`` as a small table: ``index`` counts from 0, ``values`` holds the numbers."""
    one = df.sparkSession.range(1, numPartitions=1)
    return one.select(F.posexplode(F.from_json(F.lit(json.dumps(rows)), "array<array<bigint>>")).alias(index, values))


def shard_rows(df: DataFrame, identity: Sequence[Column | str], shards: int = 16, seed: int = 42) -> DataFrame:
    """``df`` with ``shard`` (from 0) and ``slot``, the row's place in its shard (gapless from 0).

    Shard sizes differ by one row at most, and every row is as likely to land anywhere.
    ``identity`` holds the columns that tell rows apart: all random choices come from their hash and
    the seed, so reruns and retried tasks agree. Rows alike in all of them swap places freely.
    Nulls are values like any other; an empty table stays empty. Columns of ``df`` named
    ``shard`` or ``slot`` are replaced.
    """
    df = df.drop("shard", "slot")
    names = {k: free_name(df, f"_{k}") for k in ("block", "first", "second", "cell", "upto", "base", "place")}
    block, first, second, cell, upto, base, place = names.values()
    draw = lambda k: F.xxhash64(F.lit(seed), F.lit(k), *identity)

    rows = df.count()
    blocks = blocks_for(rows)
    cells = blocks_for(rows // shards)
    marked = df.withColumns({block: F.pmod(draw(0), F.lit(blocks)).cast("int"), first: draw(1), second: draw(2)})
    sizes = {r[0]: r[1] for r in marked.groupBy(block).count().collect()}  # MOST_BLOCKS rows at most
    dealt = as_table(df, deal([sizes.get(b, 0) for b in range(blocks)], shards, seed), block, upto)

    order = Window.partitionBy(block).orderBy(first, second)

    def assigned(rows: DataFrame) -> DataFrame:
        """Each block deals out its rows, in random order, by the drawn counts."""
        here = rows.withColumn(place, F.row_number().over(order)).join(F.broadcast(dealt), block)
        shard = F.size(F.filter(F.col(upto), lambda n: n < F.col(place)))
        return here.withColumns({"shard": shard, cell: F.pmod(F.shiftrightunsigned(second, 20), F.lit(cells)).cast("int")})

    # a shard's random order: by cell, then by hash within it; counts of the cells before give each cell its first slot
    before = Window.partitionBy("shard").orderBy(cell).rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        assigned(marked.select(block, first, second)).groupBy("shard", cell).count()
        .select("shard", cell, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(base))
    )
    within = Window.partitionBy("shard", cell).orderBy(second, first)
    placed = assigned(marked).withColumn(place, F.row_number().over(within)).join(starts, ["shard", cell])
    return placed.select(*df.columns, "shard", (F.col(base) + F.col(place) - 1).alias("slot"))
