"""Current-state tables in buckets of keys, where a merge rewrites only the buckets it touches.

A table is a folder of plain Parquet files. Spark's partitioned writer puts the
rows of a write into ``v<N>/_b=<bucket>``, and one small file, ``_states/<N>.json``,
then names the folder that holds each bucket's current rows. That file appears
last and in one step, so readers see either the old state or the new one, and a
failed merge changes nothing. Whoever creates a table sets its number of
buckets, which should make a bucket a few hundred megabytes.

A table can also have a catalog name. The name is a view on the folders of the
newest state, replaced after every write.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.sources import fs, snapshots

log = logging.getLogger("changeflow.keyed")

BUCKET = "_b"
BUCKETS = 16
#: So many neighbouring ids share a bucket: new ids come in runs, and a merge of them touches few buckets.
STRETCH = 4096


class KeyedTable:
    """A current-state table at ``path`` with at most one row for each value of ``keys``.

    ``buckets`` counts when the table is created; afterwards the stored number holds.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], buckets: int = BUCKETS, name: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.buckets = buckets
        self.name = name

    def latest(self) -> int | None:
        """The number of the newest complete state; null before the first."""
        names = [name for name, _ in fs.list_dir(self.spark, f"{self.path}/_states") if name.endswith(".json")]
        return max((int(name[:-5]) for name in names), default=None)

    def state(self, version: int | None = None) -> dict:
        """What the file of a state (the newest by default) says; empty before the first."""
        version = version or self.latest()
        return json.loads(fs.read_text(self.spark, f"{self.path}/_states/{version:08d}.json")) if version else {}

    def exists(self) -> bool:
        return self.latest() is not None

    def note(self) -> dict:
        """What the last writer noted, such as the stream batch that the state includes."""
        return self.state().get("note", {})

    def _bucket(self, df: DataFrame, buckets: int) -> Column:
        integral = len(self.keys) == 1 and isinstance(df.schema[self.keys[0]].dataType, T.IntegralType)
        place = F.expr(f"`{self.keys[0]}` div {STRETCH}") if integral else F.xxhash64(*self.keys)
        return F.pmod(place, F.lit(buckets)).cast("int")

    def _folders(self, state: dict, buckets: Sequence[int] | None) -> list[str]:
        chosen = range(state["buckets"]) if buckets is None else buckets
        return [f"{self.path}/v{state['folders'][str(b)]:08d}/{BUCKET}={b}" for b in chosen if str(b) in state["folders"]]

    def read(self, buckets: Sequence[int] | None = None, version: int | None = None) -> DataFrame:
        """The rows of a state (the newest by default), or only those of some buckets."""
        state = self.state(version)
        if not state:
            raise FileNotFoundError(f"no complete state under {self.path}")
        schema, folders = T.StructType.fromJson(state["schema"]), self._folders(state, buckets)
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def in_buckets(self, df: DataFrame) -> DataFrame:
        """``df`` with its bucket as a column, dealt out in the order of buckets and keys.

        Windows by bucket and keys and the write that follows then move no rows again.
        """
        count = self.state().get("buckets", self.buckets)
        return df.withColumn(BUCKET, self._bucket(df, count)).repartitionByRange(BUCKET, *self.keys)

    def touched(self, changes: DataFrame) -> list[int]:
        """The buckets that hold the keys of ``changes``."""
        keyed = changes.dropna(subset=self.keys).select(*self.keys)
        bucket = self._bucket(keyed, self.state().get("buckets", self.buckets))
        return sorted(r[0] for r in keyed.select(bucket).distinct().collect())

    def changed_since(self, version: int) -> list[int]:
        """The buckets written after state ``version``."""
        before, now = self.state(version)["folders"], self.state()["folders"]
        return sorted(int(b) for b in {*before, *now} if before.get(b) != now.get(b))

    def write(self, df: DataFrame, buckets: Sequence[int] | None = None, note: dict | None = None) -> int:
        """Make ``df`` the rows of ``buckets`` (of the whole table by default); returns the new state's number.

        Rows from ``in_buckets`` are written as they lie; others are dealt out to their buckets first.
        """
        before = self.state()
        count = before.get("buckets", self.buckets)
        used = [int(name[1:]) for name, is_dir in fs.list_dir(self.spark, self.path) if is_dir and name[1:].isdigit()]
        version = max([*used, self.latest() or 0]) + 1
        folder = f"{self.path}/v{version:08d}"
        rows = df if BUCKET in df.columns else df.withColumn(BUCKET, self._bucket(df, count)).hint("rebalance", BUCKET)
        rows.sortWithinPartitions(BUCKET, *self.keys).write.partitionBy(BUCKET).parquet(folder)
        written = [name.split("=")[1] for name, is_dir in fs.list_dir(self.spark, folder) if is_dir and name.startswith(f"{BUCKET}=")]
        kept = {} if buckets is None else {b: v for b, v in before.get("folders", {}).items() if int(b) not in buckets}
        state = {"buckets": count, "schema": json.loads(df.drop(BUCKET).schema.json()), "folders": kept | dict.fromkeys(written, version), "note": note or {}}
        fs.write_text(self.spark, f"{self.path}/_states/{version:08d}.json", json.dumps(state, default=str))
        log.info("%s: state %d complete, %d buckets written", self.path, version, len(written))
        self.publish()
        return version

    def create_if_absent(self, schema: T.StructType) -> bool:
        """Create an empty table with ``schema`` unless one exists; returns whether it was created.

        An existing table's name is moved to its newest state, in case a writer stopped before doing so.
        """
        if self.exists():
            self.publish()
            return False
        self.write(self.spark.createDataFrame([], schema), note={"created": True})
        return True

    def publish(self) -> None:
        """Let the table's catalog name, if it has one, show the newest state. Queries that already run keep theirs."""
        if not self.name:
            return
        state = self.state()
        fields = T.StructType.fromJson(state["schema"]).fields
        if state["folders"]:
            by_version: dict[int, list[str]] = {}
            for bucket, version in state["folders"].items():
                by_version.setdefault(version, []).append(bucket)
            places = ",".join(f"v{v:08d}/{BUCKET}={{{','.join(b)}}}" for v, b in by_version.items())
            rows = "SELECT {} FROM parquet.`{}`".format(", ".join(f"`{f.name}`" for f in fields), f"{self.path}/{{{places}}}")
        else:
            rows = "SELECT {} WHERE false".format(", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in fields))
        snapshots.create_database(self.spark, self.name)
        self.spark.sql(f"CREATE OR REPLACE VIEW {snapshots.table_ref(self.name)} AS {rows}")
