"""Deal rows to shards in a shuffled order that can be computed for any row.

Rows are numbered in the order of their keys, and a keyed permutation of these
numbers gives each row its place. Place p lies in shard p % shards at slot
p div shards, so shards differ by one row at most. The permutation is a Feistel
network over low and high digits. It covers slightly more numbers than there
are rows; a number that falls outside goes through it again until it falls
inside. The same seed gives the same shuffle on every cluster, and
`with_row_numbers` tells which row belongs at a place without reading any data.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.durable import new_folder

#: Times that each half of the digits is shifted by a hash of the other half.
ROUNDS = 4


def without(df: DataFrame, *names: str) -> DataFrame:
    """Leave out columns of these names, whatever their case."""
    return df.select(*(F.col(f"`{c}`") for c in df.columns if c.lower() not in names))


def number_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Append `row`, the place of each row in the order of `keys`, from 0 without gaps; nulls come first.

    Rows with equal keys are ordered by a hash of all their columns other than
    maps. Rows that are equal throughout can swap their numbers. The sorted
    rows are stored in the shared folder, as their numbers rest on the counts
    of all sorted parts. No key has to fit into one task.
    """
    spark, df = df.sparkSession, without(df, "row")
    plain = [F.col(f"`{f.name}`") for f in df.schema if "map<" not in f.dataType.simpleString()]
    order = [*(F.col(f"`{k}`") for k in keys), "__tie", "__any"]
    tied = df.select("*", F.xxhash64(*plain).alias("__tie"), F.monotonically_increasing_id().alias("__any"))
    path = new_folder(spark, "numbered-rows")
    tied.repartitionByRange(*order).sortWithinPartitions(*order).drop("__tie", "__any").withColumn("__at", F.monotonically_increasing_id()).write.parquet(path)
    # the id holds the number of the sorted part above its lowest 33 bits, and the place in the part below
    stored = spark.read.parquet(path).withColumn("__part", F.shiftright("__at", 33))
    parts = stored.groupBy("__part").count()
    offsets = parts.selectExpr("__part", "sum(count) over (order by __part) - count as __before")  # one row for each part
    row = F.col("__before") + F.col("__at").bitwiseAND(2**33 - 1)
    return stored.join(F.broadcast(offsets), "__part").withColumn("row", row).drop("__part", "__at", "__before")


def _sides(rows: int) -> tuple[int, int]:
    """How many low and high digits there are; their product is `rows` or slightly more."""
    low = isqrt(max(rows, 1) - 1) + 1
    return low, max(-(-rows // low), 1)


def _network(df: DataFrame, column: str, rows: int, seed: int, undo: bool) -> DataFrame:
    """Send each number of `column` through the network once."""
    low, high = _sides(rows)
    df = df.withColumn("__low", F.col(column) % low).withColumn("__high", F.expr(f"{column} div {low}"))
    for step in reversed(range(2 * ROUNDS)) if undo else range(2 * ROUNDS):
        part, other, size = ("__low", "__high", low) if step % 2 else ("__high", "__low", high)
        shift = F.pmod(F.xxhash64(other, F.lit(seed), F.lit(step)), F.lit(size))
        df = df.withColumn(part, F.pmod(F.col(part) - shift if undo else F.col(part) + shift, F.lit(size)))
    return df.withColumn("__new", F.col("__high") * low + F.col("__low")).drop("__low", "__high")


def longest_walk(spark: SparkSession, rows: int, seed: int) -> int:
    """How often the network has to be applied until each number below `rows` is below `rows` again.

    Only numbers outside that are reached from inside are followed. There are
    at most as many as the root of `rows`.
    """
    low, high = _sides(rows)
    outside = _network(spark.range(rows, low * high), "id", rows, seed, undo=True).where(F.col("__new") < rows).select("id")
    walks = 1
    while not outside.isEmpty():
        outside = _network(outside, "id", rows, seed, undo=False).where(F.col("__new") >= rows).select(F.col("__new").alias("id"))
        walks += 1
    return walks


def permute(df: DataFrame, column: str, rows: int, seed: int, undo: bool = False) -> DataFrame:
    """Replace each number from 0 to `rows` - 1 in `column` by its partner in the shuffle, or undo that. Null stays null."""
    for _ in range(longest_walk(df.sparkSession, rows, seed)):
        moved = _network(df, column, rows, seed, undo)
        inside = F.col("__inside") if "__inside" in df.columns else F.lit(False)
        df = moved.withColumn(column, F.when(inside, F.col(column)).otherwise(F.col("__new"))).withColumn("__inside", F.col(column) < rows).drop("__new")
    return df.drop("__inside")


def deal_to_shards(df: DataFrame, keys: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Append `row` (the place in key order), `shard` and `slot`; columns of these names are replaced.

    Each shard has slots from 0 without gaps. Rows with null or repeated keys
    are dealt like all others. An empty table stays empty.
    """
    numbered = number_rows(without(df, "shard", "slot"), keys)
    placed = permute(numbered.withColumn("__place", F.col("row")), "__place", numbered.count(), seed)
    return placed.select("*", (F.col("__place") % shards).cast("int").alias("shard"), F.expr(f"__place div {shards}").alias("slot")).drop("__place")


def with_row_numbers(places: DataFrame, rows: int, shards: int, seed: int = 0) -> DataFrame:
    """Append `row` to a table of `shard` and `slot`: which of `rows` dealt rows lies there, null where none does."""
    place = F.col("slot") * shards + F.col("shard")
    known = without(places, "row").withColumn("row", F.when((place >= 0) & (place < rows) & F.col("shard").between(0, shards - 1), place))
    return permute(known, "row", rows, seed, undo=True)


def write_shards(dealt: DataFrame, path: str) -> None:
    """Write one folder for each shard, with files that follow one another in slot order."""
    dealt.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
