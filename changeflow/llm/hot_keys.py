"""Join rows with what is known of their group, even if a few groups hold most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group with more than this part of all rows is frequent, so there are fewer frequent groups than this.
PART = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int, part: int = PART) -> DataFrame:
    """Append the columns of `groups`, which has one row for each `key`, to `rows`; `size` is dropped.

    `size` is how many of `total` rows a group has, or more if all sizes still
    add up to `total`. What is known of frequent groups, fewer than `part`, is
    sent to all tasks, and their rows are spread by a hash of all columns. Only
    the other rows are brought together by key. Rows with a null key, or with
    one that `groups` lacks, are left out.
    """
    facts = [c for c in groups.columns if c not in (key, size)]
    often = F.col(size) * part > total
    frequent = groups.where(often).select(key, F.struct(*facts).alias("__frequent"))
    others = groups.where(~often).select(key, F.lit(0).cast("long").alias("__spread"), F.struct(*facts).alias("__other"))
    spread = F.when(F.col("__frequent").isNull(), 0).otherwise(F.xxhash64(*rows.columns).bitwiseOR(F.lit(1)))
    marked = rows.join(F.broadcast(frequent), key, "left").withColumn("__spread", spread)
    known = marked.join(others, [key, "__spread"], "left").withColumn("__known", F.coalesce("__frequent", "__other"))
    return known.where("__known is not null").select(*rows.columns, *(F.col(f"__known.{c}") for c in facts))
