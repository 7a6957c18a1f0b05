"""CSV feed exports: one folder per named feed, header in every file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.sources import fs

# Write and read options that make a CSV round trip exact: microsecond
# timestamps with offset, doubled quotes, spaces kept as written.
CSV_OPTIONS = {
    "header": "true",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def feed_folder_name(name: str) -> str:
    """A feed's folder name: its trimmed, lower-cased name."""
    return name.strip().lower()


def export_csv(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` as a CSV feed with a header under ``<root>/<trimmed lower-case name>``."""
    path = f"{root.rstrip('/')}/{feed_folder_name(name)}"
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    return path


def read_csv_feed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)


def export_feeds(df: DataFrame, root: str, feed_col: str = "feed") -> list[str]:
    """Write each distinct feed of ``df`` as its own CSV folder in one pass.

    Rows are written once, partitioned by feed, then each ``feed=<name>``
    folder is renamed to ``<name>`` (a metadata operation).
    """
    spark = df.sparkSession
    staging = f"{root.rstrip('/')}/_staging"
    df.write.mode("errorifexists").options(**CSV_OPTIONS).partitionBy(feed_col).csv(staging)
    out = []
    for name, is_dir in fs.list_dir(spark, staging):
        if is_dir and name.startswith(f"{feed_col}="):
            feed = _unescape(name.split("=", 1)[1])
            dst = f"{root.rstrip('/')}/{feed}"
            fs.rename(spark, f"{staging}/{name}", dst)
            out.append(dst)
    return sorted(out)


def _unescape(part: str) -> str:
    from urllib.parse import unquote
    return unquote(part)


def read_feeds(spark: SparkSession, root: str, schema: T.StructType, feeds: list[str]) -> DataFrame:
    """Read exported feed folders back, with the folder name as ``feed``."""
    frames = [read_csv_feed(spark, f"{root.rstrip('/')}/{f}", schema).withColumn("feed", F.lit(f)) for f in feeds]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
