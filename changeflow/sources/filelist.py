"""Tables as a list of files, so that small files can be joined while large ones stay as they are.

The newest file below ``_files`` names the table's files. It appears in one step
once all new files are complete; the files it no longer names stay where they
are, so readers that have begun can finish.
"""

from __future__ import annotations

import heapq
import json
import logging
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.sources import fs

log = logging.getLogger("changeflow.filelist")

FILE = "_metadata.file_path"


def read(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the files that the newest list names; without a list, of all files below ``path``."""
    lists = sorted(name for name, _ in fs.list_dir(spark, f"{path}/_files") if name.endswith(".json"))
    if not lists:
        return spark.read.option("recursiveFileLookup", "true").parquet(path)
    return spark.read.parquet(*json.loads(fs.read_text(spark, f"{path}/_files/{lists[-1]}")))


def packed(sizes: dict[str, int], full: int) -> list[list[str]]:
    """Put files together so that none but a single one exceeds ``full``, and any two groups do together.

    Each file, the largest first, goes to the emptiest group, or to a new one if it doesn't fit there.
    """
    groups: list[tuple[int, int, list[str]]] = []
    for name in sorted(sizes, key=lambda n: (-sizes[n], n)):
        if groups and groups[0][0] + sizes[name] <= full:
            size, number, names = groups[0]
            heapq.heapreplace(groups, (size + sizes[name], number, [*names, name]))
        else:
            heapq.heappush(groups, (sizes[name], len(groups), [name]))
    return [names for _, _, names in groups]


def join_small_files(spark: SparkSession, path: str, small: int, full: int) -> int:
    """Join files with fewer than ``small`` rows into files of at most ``full`` rows; returns how many were joined.

    Each old file goes into one new file as a whole. A small file that fits to
    no other stays, as do all large files, and a second run finds nothing to
    join. Only the names and sizes of files reach the driver.
    """
    rows = read(spark, path)
    sizes = {r.file: r.rows for r in rows.groupBy(F.col(FILE).alias("file")).agg(F.count(F.lit(1)).alias("rows")).collect()}
    groups = [names for names in packed({n: s for n, s in sizes.items() if s < small}, full) if len(names) > 1]
    joined = {name: number for number, names in enumerate(groups) for name in names}
    if not joined:
        return 0
    folder = f"{path}/joined-{uuid.uuid4().hex}"
    numbers = spark.createDataFrame(list(joined.items()), "_file string, _group int")
    old = spark.read.parquet(*map(unquote, joined)).select("*", F.col(FILE).alias("_file"))
    old.join(numbers, "_file").drop("_file").repartition(F.col("_group")).write.partitionBy("_group").parquet(folder)
    files = [unquote(name) for name in sizes if name not in joined] + fs.list_files(spark, folder, ".parquet")
    number = len(fs.list_dir(spark, f"{path}/_files")) + 1
    fs.write_text(spark, f"{path}/_files/{number:08d}.json", json.dumps(files))
    log.info("%s: %d small files became %d", path, len(joined), len(groups))
    return len(joined)
