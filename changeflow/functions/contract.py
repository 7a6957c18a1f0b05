"""The sales-slip data contract and the column expressions built from it.

Bronze keeps the feed's upper-case names and inferred types; silver is the
typed, lower-case current-state contract. Names resolve case-insensitively,
so the same expressions work on either side.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY = "slip_seq_id"
SEQUENCE = "creation_date"
OPERATION = "operation_type"
INGESTION_TIME = "_ingestion_time"
SOURCE_FILE = "_source_file"

# Silver (current-state) contract: name, type, nullable.
SILVER_SCHEMA = T.StructType([
    T.StructField("slip_seq_id", T.LongType(), False),
    T.StructField("creation_date", T.TimestampType(), True),
    T.StructField("site_id", T.IntegerType(), True),
    T.StructField("start_date", T.TimestampType(), True),
    T.StructField("end_date", T.TimestampType(), True),
    T.StructField("duration", T.IntegerType(), True),
    T.StructField("item_count", T.IntegerType(), True),
    T.StructField("amount_rp", T.DecimalType(18, 2), True),
    T.StructField("line_count", T.IntegerType(), True),
    T.StructField("_ingestion_time", T.TimestampType(), True),
    T.StructField("_source_file", T.StringType(), True),
])
SILVER_COLUMNS = [f.name for f in SILVER_SCHEMA.fields]

# Bronze change log as the feed writes it (types from CSV inference).
BRONZE_SCHEMA = T.StructType([
    T.StructField("SLIP_SEQ_ID", T.LongType()),
    T.StructField("CREATION_DATE", T.TimestampType()),
    T.StructField("SITE_ID", T.IntegerType()),
    T.StructField("START_DATE", T.TimestampType()),
    T.StructField("END_DATE", T.TimestampType()),
    T.StructField("DURATION", T.IntegerType()),
    T.StructField("ITEM_COUNT", T.IntegerType()),
    T.StructField("AMOUNT_RP", T.DoubleType()),
    T.StructField("LINE_COUNT", T.IntegerType()),
    T.StructField("OPERATION_TYPE", T.StringType()),
    T.StructField("_INGESTION_TIME", T.TimestampType()),
    T.StructField("_SOURCE_FILE", T.StringType()),
    T.StructField("TENDER_TYPE", T.StringType()),
])

# Feed columns in the order extracts write them (lineage columns excluded).
FEED_COLUMNS = ["SLIP_SEQ_ID", "CREATION_DATE", "SITE_ID", "START_DATE", "END_DATE",
                "DURATION", "ITEM_COUNT", "AMOUNT_RP", "LINE_COUNT", "OPERATION_TYPE",
                "TENDER_TYPE"]

CHANGE_VIEW_COLUMNS = SILVER_COLUMNS + [OPERATION]

# Operation codes, compared exactly: case and surrounding spaces matter.
INSERT, UPDATE, DELETE = "I", "U", "D"

EPOCH = "1970-01-01 00:00:00"


def column_lookup(df: DataFrame) -> dict[str, str]:
    """Map lower-cased column names to the frame's actual names."""
    return {c.lower(): c for c in df.columns}


def amount_decimal(col: Column) -> Column:
    """A double amount as DECIMAL(18,2).

    Spark converts a double through its shortest decimal text and rounds half
    away from zero (1.005 -> 1.01, -12.345 -> -12.35); a value that does not
    fit 18 digits becomes null instead of failing the job.
    """
    return col.try_cast(T.DecimalType(18, 2))


def contract_cast(df: DataFrame, keep_operation: bool = True) -> DataFrame:
    """Select and cast bronze rows to the lower-case silver contract.

    Columns are matched ignoring case; feed columns outside the contract (the
    tender type, loyalty id, ...) are dropped. The operation code passes
    through exactly as written when ``keep_operation`` is set.
    """
    names = column_lookup(df)
    cols = []
    for field in SILVER_SCHEMA.fields:
        source = names.get(field.name)
        if source is None:
            value = F.lit(None).cast(field.dataType)
        elif field.name == "amount_rp":
            value = amount_decimal(F.col(source))
        else:
            value = F.col(source).cast(field.dataType)
        cols.append(value.alias(field.name))
    if keep_operation:
        source = names.get(OPERATION)
        op = F.col(source) if source else F.lit(None).cast("string")
        cols.append(op.cast("string").alias(OPERATION))
    return df.select(*cols)


def target_projection(df: DataFrame, target_columns: Iterable[str]) -> DataFrame:
    """Keep only the target's columns, in the target's order, values unchanged."""
    names = column_lookup(df)
    return df.select(*[F.col(names[c.lower()]).alias(c) for c in target_columns])


def operation_rank(op: Column) -> Column:
    """Rank of an operation inside one sequence value: D over U over I over the rest."""
    return (F.when(op == F.lit(DELETE), 3)
            .when(op == F.lit(UPDATE), 2)
            .when(op == F.lit(INSERT), 1)
            .otherwise(0))


# Columns that order a key's changes, latest first: the sequence, then the
# ingestion run and file that carried the change, then the operation rank,
# then payload values so that equal-sequence changes resolve the same way on
# every replay.
ORDER_LEAD = ["creation_date", "_ingestion_time", "_source_file"]
ORDER_PAYLOAD = ["amount_rp", "item_count", "line_count", "end_date", "start_date",
                 "site_id", "duration", "tender_type"]


def change_order(df: DataFrame, keys: Iterable[str] = (KEY,), extra: Iterable[Column] = (),
                 latest_first: bool = True, sequence: str = SEQUENCE) -> list[Column]:
    """Sort expressions ordering a key's changes, latest first (or earliest first).

    Works on bronze (upper-case) and silver (lower-case) frames. ``extra``
    expressions rank after the payload; ``sequence`` names the column that decides
    first; any remaining columns follow as final
    tie-breakers, so the winner never depends on physical row order.
    """
    def direct(c: Column) -> Column:
        return c.desc_nulls_last() if latest_first else c.asc_nulls_first()

    names = column_lookup(df)
    order: list[Column] = []
    used = {k.lower() for k in keys}
    for name in dict.fromkeys([sequence.lower(), *ORDER_LEAD]):
        if name in names:
            order.append(direct(F.col(names[name])))
            used.add(name)
    if OPERATION in names:
        order.append(direct(operation_rank(F.col(names[OPERATION]))))
    for name in ORDER_PAYLOAD:
        if name in names:
            order.append(direct(F.col(names[name])))
            used.add(name)
    order.extend(direct(c) for c in extra)
    if OPERATION in names:
        order.append(direct(F.col(names[OPERATION])))
        used.add(OPERATION)
    for lower, actual in names.items():
        if lower not in used and _orderable(df.schema[actual].dataType):
            order.append(direct(F.col(actual)))
    return order


def _orderable(dtype: T.DataType) -> bool:
    return not isinstance(dtype, (T.MapType, T.ArrayType, T.StructType, T.BinaryType))
