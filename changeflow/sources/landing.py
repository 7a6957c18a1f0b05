"""Landing CSV extracts: lines, headers, name binding, typing and schema inference.

Extract headers drift: columns get added, dropped, swapped, lower-cased,
padded or prefixed with a byte-order mark. Spark's CSV reader binds fields by
position under one schema, which would silently swap values, so the feed is
read as text and every line is split and bound to its own file's header by
name. Splitting, unquoting and typing are built-in column expressions (a
regular expression following CSV double-quote rules), so the whole parse runs
inside whole-stage code generation with no Python in the data path.

A landing table here is a DataFrame of ``(file_path, line_no, line)``; it
comes either from files (``read_landing_lines``) or from a stored copy.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions.contract import OPERATION

# One CSV field, starting at the line start or right after a comma: a quoted
# field (quotes doubled inside) that ends at a comma or the end of the line,
# or else any run of non-comma characters. The look-behind keeps empty fields
# (",a", "a,,b", "a,") from being skipped.
_FIELD = r'(?<=^|,)("(?:[^"]|"")*"(?=,|$)|[^,]*)'
BOM = "\ufeff"

# Value shapes accepted for each bronze type.
_INTEGER = r"^\s*[+-]?[0-9]+\s*$"
_DECIMAL = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"

# Types a column can be inferred as, narrowest first.
INFERENCE_ORDER = ["int", "bigint", "double", "timestamp", "string"]


def strip_cr(line: Column) -> Column:
    """Drop one trailing carriage return (CRLF files)."""
    return F.regexp_replace(line, "\r$", "")


def split_fields(line: Column) -> Column:
    """array<string> of the raw fields of one CSV line (quotes still on)."""
    return F.regexp_extract_all(line, F.lit(_FIELD), 1)


def unquote(field: Column) -> Column:
    """A field's text: surrounding quotes removed and doubled quotes undone."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.regexp_replace(field, '^"|"$', ""), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def field_values(line: Column) -> Column:
    """array<string> of unquoted field values; empty fields become null."""
    return F.transform(split_fields(line), lambda f: F.nullif(unquote(f), F.lit("")))


def header_names(line: Column) -> Column:
    """Normalized header names: no byte-order mark, no surrounding spaces, upper case."""
    cleaned = F.regexp_replace(strip_cr(line), f"^{BOM}", "")
    return F.transform(split_fields(cleaned), lambda f: F.upper(F.trim(unquote(f))))


def read_landing_lines(spark: SparkSession, landing_dir: str, streaming: bool = False,
                       path_root: str | None = None) -> DataFrame:
    """Files under ``landing_dir`` (recursively) as ``(file_path, line_no, line)``.

    Each file is read whole, one extract per row, and split into numbered
    lines; extracts are bounded in size, and a file never splits across tasks,
    so line 1 is always known to be the header. ``path_root`` replaces the
    physical ``landing_dir`` prefix of recorded paths (the volume name the
    producers use).
    """
    reader = spark.readStream if streaming else spark.read
    raw = reader.option("recursiveFileLookup", "true").text(landing_dir, wholetext=True)
    return lines_of(raw.select(plain_path(F.col("_metadata.file_path")).alias("file_path"), "value"),
                    landing_dir, path_root)


def lines_of(files: DataFrame, landing_dir: str | None = None, path_root: str | None = None) -> DataFrame:
    """Split ``(file_path, value)`` whole-file rows into numbered lines."""
    path = _mapped_path(F.col("file_path"), landing_dir, path_root)
    body = F.regexp_replace(F.col("value"), "\n$", "")
    return (files.select(path.alias("file_path"), F.posexplode(F.split(body, "\n")).alias("pos", "line"))
            .select("file_path", (F.col("pos") + 1).cast("int").alias("line_no"), "line"))


def split_landing(raw: DataFrame, landing_dir: str | None = None,
                  path_root: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Header-bound data lines and per-file headers from Spark's splittable line reader.

    ``raw`` is ``read_split_lines`` output: ``file_path``, ``block_start``
    (the split offset) and ``value``. A large extract is read by many tasks;
    its header is the first line of the split that starts at offset 0, found
    as the smallest row id there (ids grow in reading order inside a task).
    The line reader already strips line endings. Returns
    ``(file_path, header, line, fields)`` for non-empty data lines, and
    ``(file_path, header)`` for every file with a header line.
    """
    path = _mapped_path(F.col("file_path"), landing_dir, path_root)
    rows = raw.select(path.alias("file_path"), F.col("block_start"), F.col("value").alias("line"),
                      F.monotonically_increasing_id().alias("_row"))
    first = (rows.where(F.col("block_start") == 0).groupBy("file_path")
             .agg(F.min("_row").alias("_header_row")))
    headers = (rows.join(first, (rows["file_path"] == first["file_path"]) & (rows["_row"] == first["_header_row"]),
                         "left_semi")
               .select("file_path", header_names(F.col("line")).alias("header")))
    data = (rows.join(first, "file_path", "left")
            .where((F.col("_row") != F.col("_header_row")) & (strip_cr(F.col("line")) != ""))
            .select("file_path", strip_cr(F.col("line")).alias("line")))
    bound = (data.join(headers, "file_path", "left")
             .select("file_path", "header", "line", field_values(F.col("line")).alias("fields")))
    return bound, headers


# Longer than any file is old; a file stream skips files older than this.
ANY_AGE = "36500d"


def plain_path(uri: Column) -> Column:
    """A file's path as it was given: file metadata writes it as a URI, with a space as ``%20``."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def read_split_lines(reader, landing_dir: str) -> DataFrame:
    """Landing files (recursively) through the splittable line reader, with split offsets."""
    # Files count as new whatever their modification time: copies often keep an old one.
    return (reader.option("recursiveFileLookup", "true").option("maxFileAge", ANY_AGE).text(landing_dir)
            .select(plain_path(F.col("_metadata.file_path")).alias("file_path"),
                    F.col("_metadata.file_block_start").alias("block_start"), "value"))


def _mapped_path(path: Column, landing_dir: str | None, path_root: str | None) -> Column:
    if path_root is None or landing_dir is None:
        return path
    physical = landing_dir.rstrip("/").split(":", 1)[-1] if "://" not in landing_dir else landing_dir.rstrip("/")
    rel = F.regexp_extract(path, "^.*?" + _regex_escape(physical) + "(/.*)$", 1)
    return F.when(rel != "", F.concat(F.lit(path_root.rstrip("/")), rel)).otherwise(path)


def _regex_escape(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in text)


def with_headers(lines: DataFrame) -> DataFrame:
    """Data lines (line_no > 1, not empty) with their file's header names and field values.

    Headers (one per file) join back to their lines by path; the adaptive
    planner broadcasts them when the measured size allows.
    """
    headers = lines.where(F.col("line_no") == 1).select(
        "file_path", header_names(F.col("line")).alias("header"))
    data = (lines.where(F.col("line_no") > 1)
            .withColumn("line", strip_cr(F.col("line")))
            .where(F.col("line") != ""))
    return (data.join(headers, "file_path", "left")
            .withColumn("fields", field_values(F.col("line"))))


def bound(name: str) -> Column:
    """The raw text under header column ``name`` of the current line (null if absent)."""
    pos = F.array_position(F.col("header"), F.lit(name.upper()))
    return F.when(pos > 0, F.try_element_at(F.col("fields"), pos.cast("int")))


def parse_as(value: Column, dtype: T.DataType) -> Column:
    """Typed value of a field's text, or null when it does not parse as the type."""
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType)):
        return F.when(value.rlike(_INTEGER), F.trim(value).try_cast(dtype))
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        return F.when(value.rlike(_DECIMAL), F.trim(value).try_cast(dtype))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        text = F.regexp_replace(value, "T", " ")
        return F.when(value.rlike(_TIMESTAMP),
                      F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]")).cast(dtype))
    if isinstance(dtype, T.StringType):
        return value
    return value.try_cast(dtype)


def parses_as(value: Column, type_name: str) -> Column:
    """Whether a non-null field text parses as one of the inference types."""
    if type_name == "int":
        return value.rlike(_INTEGER) & F.trim(value).try_cast("int").isNotNull()
    if type_name == "bigint":
        return value.rlike(_INTEGER) & F.trim(value).try_cast("bigint").isNotNull()
    if type_name == "double":
        return value.rlike(_DECIMAL)
    if type_name == "timestamp":
        return value.rlike(_TIMESTAMP) & F.try_to_timestamp(
            F.regexp_replace(value, "T", " "), F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]")).isNotNull()
    return F.lit(True)


def typed_rows(bound_lines: DataFrame, schema: T.StructType, keep: Sequence[str] = ()) -> DataFrame:
    """Bind each data line's fields by header name and type them per ``schema``.

    Columns absent from a file's header are null; values that do not parse
    are null; the operation code is kept exactly as written.
    """
    cols = [parse_as(bound(f.name), f.dataType).alias(f.name) for f in schema.fields]
    return bound_lines.select(*cols, *keep)


# --- schema inference ---------------------------------------------------------

def header_columns(lines: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Each header column with its first appearance: (column_name, first) ordered by ``first``.

    Files are taken by arrival time (when ``files`` gives one) then path, and
    columns by their place in the header.
    """
    headers = lines.where(F.col("line_no") == 1).select(
        "file_path", F.posexplode(header_names(F.col("line"))).alias("col_pos", "column_name"))
    if files is not None:
        headers = headers.join(files.select("file_path", "arrived_at"), "file_path", "left")
    else:
        headers = headers.withColumn("arrived_at", F.lit(None).cast("timestamp"))
    first = F.struct(F.col("arrived_at"), F.col("file_path"), F.col("col_pos"))
    return (headers.where(F.col("column_name") != "")
            .groupBy("column_name").agg(F.min(first).alias("first")))


def infer_column_types(lines: DataFrame) -> DataFrame:
    """(column_name, data_type): the narrowest type parsing every non-empty value."""
    return infer_bound_types(with_headers(lines))


def infer_bound_types(bound: DataFrame) -> DataFrame:
    """``infer_column_types`` over data lines already bound to their headers."""
    cells = (bound
             .select(F.posexplode(F.arrays_zip(F.col("header").alias("name"),
                                               F.col("fields").alias("value"))).alias("i", "cell"))
             .select(F.col("cell.name").alias("column_name"), F.col("cell.value").alias("value"))
             .where(F.col("column_name").isNotNull() & F.col("value").isNotNull()))
    checks = [F.bool_and(parses_as(F.col("value"), t)).alias(t) for t in INFERENCE_ORDER[:-1]]
    agg = cells.groupBy("column_name").agg(*checks)
    chosen = F.lit("string")
    for t in reversed(INFERENCE_ORDER[:-1]):
        chosen = F.when(F.col(t), F.lit(t)).otherwise(chosen)
    return agg.select("column_name", chosen.alias("data_type"))


def header_order(headers: DataFrame) -> DataFrame:
    """(column_name, first) from per-file headers ``(file_path, header)``, files by path."""
    return (headers.select("file_path", F.posexplode("header").alias("col_pos", "column_name"))
            .where(F.col("column_name") != "")
            .groupBy("column_name").agg(F.min(F.struct("file_path", "col_pos")).alias("first")))


def infer_schema_table(lines: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """(column_name, data_type, position): one row per column across all files.

    A column with no non-empty value is a string. The final numbering runs
    over one row per distinct column name (a few dozen at most).
    """
    cols = header_columns(lines, files)
    types = infer_column_types(lines)
    order = Window.orderBy(F.col("first"))
    return (cols.join(types, "column_name", "left")
            .select("column_name", F.coalesce(F.col("data_type"), F.lit("string")).alias("data_type"),
                    F.row_number().over(order).cast("int").alias("position")))


def schema_from_table(rows: Iterable) -> T.StructType:
    """A StructType from (column_name, data_type, position) rows."""
    ordered = sorted(rows, key=lambda r: r["position"])
    return T.StructType([T.StructField(r["column_name"], T._parse_datatype_string(r["data_type"]))
                         for r in ordered])


def widen(stored: T.StructType, inferred: T.StructType) -> T.StructType:
    """The stored schema plus any inferred column it lacks (names compared ignoring case).

    Existing columns keep their names, order and types; new ones append.
    """
    have = {f.name.lower() for f in stored.fields}
    extra = [f for f in inferred.fields if f.name.lower() not in have]
    return T.StructType(list(stored.fields) + extra)


# --- header drift, parse errors, default operation ------------------------------

def header_drift(lines: DataFrame, reference: Sequence[str]) -> DataFrame:
    """Per file: header names added to / missing from the reference, reordering, data lines."""
    ref = F.array(*[F.lit(c) for c in reference])
    headers = lines.where(F.col("line_no") == 1).select("file_path", header_names(F.col("line")).alias("h"))
    data = (lines.where(F.col("line_no") > 1).where(strip_cr(F.col("line")) != "")
            .groupBy("file_path").agg(F.count(F.lit(1)).alias("data_lines")))
    shared_h = F.filter(F.col("h"), lambda x: F.array_contains(ref, x))
    shared_r = F.filter(ref, lambda x: F.array_contains(F.col("h"), x))
    return (headers.join(data, "file_path", "left")
            .select("file_path",
                    F.array_sort(F.array_distinct(F.array_except(F.col("h"), ref))).alias("added"),
                    F.array_sort(F.array_except(ref, F.col("h"))).alias("missing"),
                    (shared_h != shared_r).alias("reordered"),
                    F.coalesce(F.col("data_lines"), F.lit(0)).cast("bigint").alias("data_lines")))


def parse_errors(lines: DataFrame, types: dict[str, T.DataType]) -> DataFrame:
    """One row per field that does not parse as its column's type, or per malformed line.

    A line whose field count differs from its header's gives one row with
    column ``*`` holding the line itself.
    """
    data = with_headers(lines)
    malformed = (data.where(F.size("fields") != F.size("header"))
                 .select("file_path", "line_no", F.lit("*").alias("column_name"), F.col("line").alias("value")))
    cells = (data.where(F.size("fields") == F.size("header"))
             .select("file_path", "line_no",
                     F.explode(F.arrays_zip(F.col("header").alias("name"), F.col("fields").alias("value"))).alias("c"))
             .select("file_path", "line_no", F.col("c.name").alias("column_name"), F.col("c.value").alias("value"))
             .where(F.col("value").isNotNull()))
    bad = F.lit(False)
    for name, dtype in types.items():
        bad = F.when(F.col("column_name") == name, parse_as(F.col("value"), dtype).isNull()).otherwise(bad)
    return malformed.unionByName(cells.where(bad))


def operation_or_insert(operation: str = OPERATION) -> Column:
    """The line's operation code, or ``I`` when its file's header has no operation column."""
    pos = F.array_position(F.col("header"), F.lit(operation.upper()))
    return F.when(pos > 0, F.try_element_at(F.col("fields"), pos.cast("int"))).otherwise(F.lit("I"))
