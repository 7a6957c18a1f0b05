"""Physical layout of written tables: key-clustered, evenly sized, compacted.

These replace storage-layer features (clustering on the merge key, optimized
writes, automatic compaction) with ordinary Spark write plans.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


TARGET_ROWS_PER_FILE = 250_000


def file_budget(rows: int, rows_per_file: int = TARGET_ROWS_PER_FILE) -> int:
    return max(1, math.ceil(rows / rows_per_file))


def clustered_write(df: DataFrame, path: str, keys: list[str], rows_per_file: int = TARGET_ROWS_PER_FILE,
                    rows: int | None = None) -> None:
    """Write ``df`` so each file holds a disjoint key range, sorted by key inside.

    Range partitioning samples the keys to cut balanced, non-overlapping
    ranges (one task and one file each); sorting within each partition puts
    rows in key order, so Parquet min/max statistics let key lookups skip
    files and row groups.
    """
    n = rows if rows is not None else df.count()
    parts = file_budget(n, rows_per_file)
    (df.repartitionByRange(parts, *[F.col(k).asc_nulls_first() for k in keys])
       .sortWithinPartitions(*keys)
       .write.mode("errorifexists").parquet(path))


def write_two_ways(df: DataFrame, path: str, first: str, second: str, rows_per_file: int = TARGET_ROWS_PER_FILE,
                   min_side: int = 8) -> None:
    """Write ``df`` so that lookups by ``first`` and lookups by ``second`` both skip most files.

    The table is cut into stripes at quantiles of the number ``first``, and
    each stripe into as many files by ``second``. Of n * n files, a lookup by
    ``first`` opens the n of one stripe; one by ``second`` opens one or two in
    each stripe. Rows of a frequent value of ``second`` spread over several files.
    """
    side = max(min_side, math.ceil(math.sqrt(file_budget(df.count(), rows_per_file))))
    cuts = df.approxQuantile(first, [i / side for i in range(1, side)], 0.1 / side)
    stripe = sum(((F.col(first) >= cut).cast("int") for cut in cuts), F.lit(0))
    order = [F.coalesce(stripe, F.lit(0)), F.col(second).asc_nulls_first(), F.col(first)]
    df.repartitionByRange(side * side, *order).sortWithinPartitions(second, first).write.mode("errorifexists").parquet(path)


def sized_write(df: DataFrame, path: str, rows_per_file: int = TARGET_ROWS_PER_FILE,
                max_rows_per_file: int = 2 * TARGET_ROWS_PER_FILE, rows: int | None = None) -> None:
    """Write ``df`` as a few evenly sized files: about ``rows_per_file`` rows each.

    A round-robin repartition into the file budget balances rows exactly
    (no key skew can make one file large); ``maxRecordsPerFile`` is the hard
    upper bound per file.
    """
    n = rows if rows is not None else df.count()
    (df.repartition(file_budget(n, rows_per_file))
       .write.mode("errorifexists").option("maxRecordsPerFile", max_rows_per_file).parquet(path))


def compact(spark, source: str, target: str, rows_per_file: int = TARGET_ROWS_PER_FILE) -> None:
    """Rewrite a table stored as many small files into few files at a new location.

    The source is only read; it stays complete and readable until (and after)
    the new location is committed.
    """
    df = spark.read.parquet(source)
    sized_write(df, target, rows_per_file, rows=df.count())


def parquet_file_stats(spark, path: str, key: str) -> DataFrame:
    """Per written file: rows and min/max of ``key`` (from the data, one pass)."""
    return (spark.read.parquet(path).groupBy(F.input_file_name().alias("file"))
            .agg(F.count(F.lit(1)).alias("rows"), F.min(key).alias("min_key"), F.max(key).alias("max_key")))
