"""The append-only bronze change log: writing it by day, reading it as a batch or as a stream.

Rows of one append go to ``<log>/_types=<n>/_ingestion_day=<day>/<append>``, so a
job that reads on from its cursor opens only the days it still needs. The log's
schema lies beside them in ``_schema`` and grows in two ways. A new column is
null in files written before. A column whose values no longer fit its type gets
a wider one; later files then carry the next types number, and files of each
number are read with the types they were written with.

Other folders of Parquet files, nested or not, can be read as a log too; their
schema comes from the files.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.sources import fs
from changeflow.sources.landing import ANY_AGE
from changeflow.sources.snapshots import table_ref

log = logging.getLogger("changeflow.bronze")

TYPES, DAY = "_types", "_ingestion_day"
TIME = "_INGESTION_TIME"
#: Each type holds all values of those before it. Whole numbers beyond 2**53 are rounded as doubles.
WIDER = ["int", "bigint", "double"]


# --- the stored schema ---------------------------------------------------------

def _schemas(spark: SparkSession, path: str) -> list[dict]:
    """All stored schemas, oldest first, each with its types number."""
    names = sorted(name for name, _ in fs.list_dir(spark, f"{path}/_schema") if name.endswith(".json"))
    return [json.loads(fs.read_text(spark, f"{path}/_schema/{name}")) for name in names]


def load_schema(spark: SparkSession, path: str) -> T.StructType | None:
    """The log's newest stored schema; null if none is stored."""
    stored = _schemas(spark, path)
    return T.StructType.fromJson(stored[-1]["schema"]) if stored else None


def save_schema(spark: SparkSession, path: str, schema: T.StructType) -> int:
    """Store ``schema`` unless it is the newest one already; returns its types number."""
    stored = _schemas(spark, path)
    types = stored[-1]["types"] if stored else 1
    if stored:
        newest = T.StructType.fromJson(stored[-1]["schema"])
        if newest == schema:
            return types
        now = {f.name: f.dataType for f in schema}
        types += any(now.get(f.name, f.dataType) != f.dataType for f in newest)
    fs.write_text(spark, f"{path}/_schema/{len(stored) + 1:08d}.json", json.dumps({"types": types, "schema": json.loads(schema.json())}))
    return types


def stored_schema(spark: SparkSession, path: str) -> T.StructType:
    """The log's schema: the stored one, else that of its files together."""
    return load_schema(spark, path) or spark.read.option("recursiveFileLookup", "true").option("mergeSchema", "true").parquet(path).schema


def widened(stored: T.StructType, new: T.StructType) -> T.StructType:
    """``stored`` with wider types where ``new`` needs them, and with the columns it lacks."""
    incoming = {f.name.upper(): f for f in new}
    fields = []
    for field in stored:
        other = incoming.pop(field.name.upper(), field).dataType
        if other != field.dataType:
            names = [t.simpleString() for t in (field.dataType, other)]
            if not set(names) <= set(WIDER):
                raise TypeError(f"column {field.name} is {names[0]} and can't take {names[1]} values")
            field = T.StructField(field.name, max(field.dataType, other, key=lambda t: WIDER.index(t.simpleString())))
        fields.append(field)
    return T.StructType(fields + list(incoming.values()))


# --- writing -------------------------------------------------------------------

def append_rows(rows: DataFrame, path: str, name: str) -> bool:
    """Append ``rows`` to the log as the append ``name``, unless that was done before.

    Files already in the log stay as they are. A day's rows appear in one
    step, and a repeated append after a stop adds only the days that are
    missing. Returns whether rows were written.
    """
    spark = rows.sparkSession
    done = f"{path}/_appends/{name}"
    if fs.exists(spark, done):
        return False
    stored = load_schema(spark, path)
    schema = widened(stored, rows.schema) if stored else rows.schema
    known = {c.upper() for c in rows.columns}
    typed = [(F.col(f.name) if f.name.upper() in known else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema]
    pending = f"{path}/.{name}-{uuid.uuid4().hex}"
    rows.select(*typed, F.to_date(TIME).alias(DAY)).hint("rebalance", DAY).write.partitionBy(DAY).parquet(pending)
    days = [day for day, _ in fs.list_dir(spark, pending) if day.startswith(f"{DAY}=")]
    types = save_schema(spark, path, schema) if days else None  # without rows, no type changes
    for day in days:
        place = f"{path}/{TYPES}={types}/{day}"
        if not fs.exists(spark, f"{place}/{name}"):
            fs.mkdirs(spark, place)
            if not fs.rename(spark, f"{pending}/{day}", f"{place}/{name}"):
                raise OSError(f"could not publish {place}/{name}")
    fs.write_text(spark, done, "")
    return bool(days)


# --- reading -------------------------------------------------------------------

def source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a single-file table becomes a one-file glob."""
    if fs.is_file(spark, path):
        name = path.rstrip("/")
        return f"{name[:-1]}[{name[-1]}]"
    return path


def by_day(spark: SparkSession, path: str) -> bool:
    """Whether all rows at ``path`` lie in folders by types and day."""
    visible = [name for name, _ in fs.list_dir(spark, path) if "=" in name or not name.startswith((".", "_"))]
    return bool(visible) and all(name.startswith(f"{TYPES}=") for name in visible)


def read_days(spark: SparkSession, path: str, after: dt.datetime | None = None) -> DataFrame:
    """Rows of a log kept by day, with their day in ``_ingestion_day``; only days from that of ``after`` on are opened."""
    groups = {s["types"]: T.StructType.fromJson(s["schema"]) for s in _schemas(spark, path)}
    newest = list(groups.values())[-1]
    parts = []
    for number, schema in groups.items():
        placed = T.StructType([*schema, T.StructField(TYPES, T.IntegerType()), T.StructField(DAY, T.DateType())])
        part = spark.read.schema(placed).parquet(path).where(F.col(TYPES) == number)
        if after is not None:
            part = part.where(F.col(DAY) >= F.to_date(F.lit(after)))
        known = {f.name for f in schema}
        parts.append(part.select(*[(F.col(f.name) if f.name in known else F.lit(None)).cast(f.dataType).alias(f.name) for f in newest], DAY))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.union(part)
    return rows


def read_bronze(spark: SparkSession, path: str, schema: T.StructType | None = None, after: dt.datetime | None = None) -> DataFrame:
    """The log as a batch; with ``after`` only rows ingested later than that."""
    if schema is None and by_day(spark, path):
        rows = read_days(spark, path, after).drop(DAY)
    else:
        rows = spark.read.schema(schema or stored_schema(spark, path)).option("recursiveFileLookup", "true").parquet(path)
    return rows if after is None else rows.where(F.col(TIME) > F.lit(after))


def stream_bronze(spark: SparkSession, source: str, schema: T.StructType | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Bronze as a stream from its beginning, with the schema declared up front.

    ``source`` is the log's path or, if it holds no slash, the name of a
    registered table.
    """
    reader = spark.readStream.option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if "/" not in source:
        return reader.table(table_ref(source))
    reader = reader.schema(schema or stored_schema(spark, source)).option("recursiveFileLookup", "true")
    return reader.parquet(source_path(spark, source))
