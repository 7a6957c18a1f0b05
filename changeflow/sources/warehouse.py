"""Named tables stored as Parquet under one root folder (``<root>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeflow.session import prepare

SLIP_CHANGES = "slip_changes"
SLIP_CURRENT = "slip_current"
LANDING_FILES = "landing_files"
LANDING_LINES = "landing_lines"
CDC_CURSORS = "cdc_cursors"
FLOW_SETTINGS = "flow_settings"


class Warehouse:
    """Reads the change log, current state, landing and control tables by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = prepare(spark)
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def changes(self) -> DataFrame:
        return self.table(SLIP_CHANGES)

    def current(self) -> DataFrame:
        return self.table(SLIP_CURRENT)

    def cursors(self) -> DataFrame:
        return self.table(CDC_CURSORS)

    def flows(self) -> DataFrame:
        return self.table(FLOW_SETTINGS)

    def landing_files(self) -> DataFrame:
        return self.table(LANDING_FILES)

    def landing_lines(self) -> DataFrame:
        return self.table(LANDING_LINES)
