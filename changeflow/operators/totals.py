"""Counts and amounts per group that follow changes without a recount."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AMOUNT = "decimal(28,2)"


def count_slips(slips: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group: slips, the sum of their known amounts, and how many amounts are known."""
    amount = F.coalesce(F.sum("amount_rp"), F.lit(0)).cast(AMOUNT)
    return slips.groupBy(*by).agg(F.count(F.lit(1)).alias("slips"), amount.alias("amount_sum"), F.count("amount_rp").alias("amount_n"))


def follow(totals: DataFrame, before: DataFrame, after: DataFrame, by: Sequence[str]) -> DataFrame:
    """``totals`` once slips ``before`` have become slips ``after``; groups without slips go. Null is a group of its own.

    A slip that moves from one group to another counts in both.
    """
    gone = count_slips(before, by).select(*by, *((-F.col(c)).alias(c) for c in ("slips", "amount_sum", "amount_n")))
    moved = totals.unionByName(count_slips(after, by)).unionByName(gone)
    sums = moved.groupBy(*by).agg(F.sum("slips").alias("slips"), F.sum("amount_sum").cast(AMOUNT).alias("amount_sum"), F.sum("amount_n").alias("amount_n"))
    return sums.where(F.col("slips") > 0)


def shown(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Groups with their slips and amount; the amount is null if none is known."""
    return totals.select(*by, "slips", F.when(F.col("amount_n") > 0, F.col("amount_sum")).alias("amount_rp"))
