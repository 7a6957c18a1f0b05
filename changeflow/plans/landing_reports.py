"""Checks over landed extracts before they are ingested: headers, values, operations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from changeflow.functions.contract import FEED_COLUMNS
from changeflow.sources import landing
from changeflow.sources.warehouse import Warehouse

# Bronze types of the feed columns, used to flag fields that will not parse.
FIELD_TYPES: dict[str, T.DataType] = {
    "SLIP_SEQ_ID": T.LongType(), "LOYALTY_ID": T.LongType(),
    "SITE_ID": T.IntegerType(), "DURATION": T.IntegerType(),
    "ITEM_COUNT": T.IntegerType(), "LINE_COUNT": T.IntegerType(),
    "AMOUNT_RP": T.DoubleType(),
    "CREATION_DATE": T.TimestampType(), "START_DATE": T.TimestampType(), "END_DATE": T.TimestampType(),
}


def default_operation(spark: SparkSession, root: str) -> DataFrame:
    """Each landed data line's operation code, ``I`` where the file has no operation column."""
    lines = Warehouse(spark, root).landing_lines()
    return (landing.with_headers(lines)
            .select("file_path", "line_no", landing.operation_or_insert().alias("operation_type")))


def landing_header_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: columns added, missing and reordered against the bronze feed columns."""
    return landing.header_drift(Warehouse(spark, root).landing_lines(), FEED_COLUMNS)


def landing_parse_errors(spark: SparkSession, root: str) -> DataFrame:
    """Landed fields that do not parse as their bronze type, and lines of the wrong width."""
    return landing.parse_errors(Warehouse(spark, root).landing_lines(), FIELD_TYPES)
