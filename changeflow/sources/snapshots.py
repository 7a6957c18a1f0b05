"""Current-state tables as numbered Parquet snapshots, plus table registration.

Parquet has no in-place update, and overwriting a path that the same plan
reads would destroy it. A table is therefore a folder of numbered versions
(``v00000001``, ...); a write always produces the next version in a new
folder and is visible once its ``_SUCCESS`` marker exists, so readers keep a
complete previous version while a merge runs. Each version can carry a small
JSON note (for example, the stream batch or cursor it reflects), which makes
a replayed write detectable. The single-writer-per-table convention is the
only coordination assumed.
"""

from __future__ import annotations

import json
import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.session import checkpoint_root
from changeflow.sources import fs

log = logging.getLogger("changeflow.snapshots")

_VERSION = re.compile(r"^v(\d{8})$")


def versions(spark: SparkSession, table: str) -> list[int]:
    """Committed version numbers of a snapshot table, ascending."""
    out = []
    for name, is_dir in fs.list_dir(spark, table):
        m = _VERSION.match(name)
        if is_dir and m and fs.exists(spark, f"{table}/{name}/_SUCCESS"):
            out.append(int(m.group(1)))
    return sorted(out)


def version_path(table: str, version: int) -> str:
    return f"{table}/v{version:08d}"


def latest_version(spark: SparkSession, table: str) -> int | None:
    vs = versions(spark, table)
    return vs[-1] if vs else None


def exists(spark: SparkSession, table: str) -> bool:
    return latest_version(spark, table) is not None


def read(spark: SparkSession, table: str, version: int | None = None) -> DataFrame:
    """The latest (or a given) committed version of a snapshot table."""
    v = latest_version(spark, table) if version is None else version
    if v is None:
        raise FileNotFoundError(f"no committed version under {table}")
    return spark.read.parquet(version_path(table, v) + "/data")


def note(spark: SparkSession, table: str, version: int | None = None) -> dict:
    v = latest_version(spark, table) if version is None else version
    if v is None:
        return {}
    text = fs.read_text(spark, f"{version_path(table, v)}/_NOTE.json")
    return json.loads(text) if text else {}


def write(df: DataFrame, table: str, meta: dict | None = None, max_records_per_file: int | None = None) -> int:
    """Write ``df`` as the next version of ``table``; returns the version number.

    The previous versions are left in place, so readers that already resolved
    the old version keep working.
    """
    spark = df.sparkSession
    used = [int(m.group(1)) for name, is_dir in fs.list_dir(spark, table) if is_dir and (m := _VERSION.match(name))]
    v = max(used, default=0) + 1
    path = version_path(table, v)
    writer = df.write.mode("errorifexists")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    # The note is written before the data commits; _SUCCESS makes both visible.
    fs.write_text(spark, f"{path}/_NOTE.json", json.dumps(meta or {}, default=str))
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(path + "/data")
    fs.write_text(spark, f"{path}/_SUCCESS", "")
    log.info("committed %s version %d", table, v)
    return v



def create_if_absent(spark: SparkSession, table: str, schema: T.StructType) -> bool:
    """Create an empty typed table unless one exists; returns whether it was created."""
    if exists(spark, table):
        return False
    write(spark.createDataFrame([], schema), table, {"created": True})
    return True


def require_non_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Fail the write of any row with a null in ``columns`` (a NOT NULL contract).

    Parquet accepts nulls in columns declared non-nullable, so the check is an
    expression evaluated while the rows are written: the job fails, the new
    version never gets its ``_SUCCESS`` marker, and readers keep the old one.
    """
    out = []
    for c in df.columns:
        if c in columns:
            out.append(F.when(F.col(c).isNull(),
                              F.raise_error(F.lit(f"NOT NULL constraint violated: column {c} is null"))
                              ).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def create_database(spark: SparkSession, name: str) -> str:
    """Create the database of table ``name`` unless it exists; returns the database's name.

    The catalog accepts one- or two-part names, so a three-part
    ``layer.schema.table`` name maps to the database ``layer_schema``.
    """
    db = "_".join(name.split(".")[:-1]) or "default"
    if not spark.catalog.databaseExists(db):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{checkpoint_root(spark)}/catalog/{db}.db'")
    return db


def register_external(spark: SparkSession, name: str, location: str, schema: T.StructType,
                      fmt: str = "parquet") -> bool:
    """Register a table over existing files if the name is free; never touches the data.

    Columns that a registered table lacks are added to it. Returns whether the
    table was created.
    """
    db, tbl = create_database(spark, name), name.split(".")[-1]
    if spark.catalog.tableExists(f"{db}.{tbl}"):
        details = spark.sql(f"DESCRIBE TABLE EXTENDED `{db}`.`{tbl}`").where("col_name = 'Location'").collect()
        bare = lambda path: re.sub("^file:/*", "/", path).rstrip("/")
        if details and bare(details[0].data_type) != bare(location):
            raise ValueError(f"{name} is registered at {details[0].data_type}, not at {location}")
        known = {c.lower() for c in spark.table(f"`{db}`.`{tbl}`").columns}
        new = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name.lower() not in known)
        if new:
            spark.sql(f"ALTER TABLE `{db}`.`{tbl}` ADD COLUMNS ({new})")
        return False
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{db}`.`{tbl}` ({cols}) USING {fmt} "
              f"OPTIONS (recursiveFileLookup 'true') LOCATION '{location}'")
    return True


def table_ref(name: str) -> str:
    parts = name.split(".")
    return f"`{'_'.join(parts[:-1]) or 'default'}`.`{parts[-1]}`"
