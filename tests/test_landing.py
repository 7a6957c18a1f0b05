"""Landing CSV parsing: field splitting, header binding, typing, inference, drift."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.sources import landing

SPLITS = [
    ("a,b,c", ["a", "b", "c"]),
    (",a", ["", "a"]),
    ("a,", ["a", ""]),
    ("a,,b", ["a", "", "b"]),
    (",,", ["", "", ""]),
    ('"1,250.00",x', ['"1,250.00"', "x"]),
    ('"say ""hi""",2', ['"say ""hi"""', "2"]),
    ('a"b,c', ['a"b', "c"]),
]


@pytest.mark.parametrize("line,fields", SPLITS)
def test_split_follows_csv_quote_rules(spark, line, fields):
    got = spark.createDataFrame([(line,)], "line string").select(landing.split_fields(F.col("line"))).first()[0]
    assert got == fields


def test_values_unquote_and_empty_is_null(spark):
    df = spark.createDataFrame([('"a ""b""",,"1,5"',)], "line string")
    assert df.select(landing.field_values(F.col("line"))).first()[0] == ['a "b"', None, "1,5"]


def test_header_names_drop_bom_spaces_cr_and_case(spark):
    df = spark.createDataFrame([("\ufeff slip_seq_id , Amount_RP\r",)], "line string")
    assert df.select(landing.header_names(F.col("line"))).first()[0] == ["SLIP_SEQ_ID", "AMOUNT_RP"]


def lines(spark, files):
    rows = [(path, i + 1, text) for path, body in files.items() for i, text in enumerate(body)]
    return spark.createDataFrame(rows, "file_path string, line_no int, line string")


def test_binding_by_name_not_position(spark):
    # Two made-up extracts whose headers list the same columns in different orders.
    df = lines(spark, {"f1": ["ID,AMOUNT,OP", "1,2.5,I"], "f2": ["amount , id", "7.0,2\r", ""]})
    schema = T.StructType([T.StructField("ID", T.LongType()), T.StructField("AMOUNT", T.DoubleType()),
                           T.StructField("OP", T.StringType())])
    out = sorted(landing.typed_rows(landing.with_headers(df), schema).collect())
    assert [tuple(r) for r in out] == [(1, 2.5, "I"), (2, 7.0, None)]


def test_unparseable_values_become_null(spark):
    df = lines(spark, {"f": ["SITE_ID,AMOUNT_RP,CREATION_DATE",
                             'S0123,"1,250.00",2026-03-29T00:00:00', "12,N/A,2026-03-29 01:02:03", "7,125000,junk"]})
    schema = T.StructType([T.StructField("SITE_ID", T.IntegerType()), T.StructField("AMOUNT_RP", T.DoubleType()),
                           T.StructField("CREATION_DATE", T.TimestampType())])
    out = landing.typed_rows(landing.with_headers(df), schema).collect()
    assert [r.SITE_ID for r in out] == [None, 12, 7]
    assert [r.AMOUNT_RP for r in out] == [None, None, 125000.0]
    assert [r.CREATION_DATE is None for r in out] == [False, False, True]


def test_inference_picks_the_narrowest_type(spark):
    df = lines(spark, {"f": ["A,B,C,D,E,F", "1,9999999999,1.5,2026-01-01 00:00:00,x,",
                             "2,1,2,2026-01-01T01:00:00,3,"]})
    table = {r.column_name: (r.data_type, r.position) for r in landing.infer_schema_table(df).collect()}
    assert table == {"A": ("int", 1), "B": ("bigint", 2), "C": ("double", 3), "D": ("timestamp", 4),
                     "E": ("string", 5), "F": ("string", 6)}


def test_widen_only_adds_columns():
    stored = T.StructType([T.StructField("A", T.IntegerType())])
    inferred = T.StructType([T.StructField("a", T.StringType()), T.StructField("B", T.LongType())])
    assert landing.widen(stored, inferred).simpleString() == "struct<A:int,B:bigint>"


def test_header_drift_and_parse_errors(spark):
    df = lines(spark, {"f": ["B,A,X", "1,2,3", "1,2"], "g": ["A,B"]})
    drift = {r.file_path: r for r in landing.header_drift(df, ["A", "B", "C"]).collect()}
    assert drift["f"].added == ["X"] and drift["f"].missing == ["C"] and drift["f"].reordered
    assert drift["f"].data_lines == 2 and drift["g"].data_lines == 0 and not drift["g"].reordered
    errors = landing.parse_errors(df, {"A": T.IntegerType()}).collect()
    assert [(e.line_no, e.column_name, e.value) for e in errors] == [(3, "*", "1,2")]


def test_default_operation(spark):
    df = lines(spark, {"with": ["ID,OPERATION_TYPE", "1, U", "2,"], "without": ["ID", "3"]})
    out = sorted(landing.with_headers(df).select("file_path", "line_no", landing.operation_or_insert().alias("op"))
                 .collect())
    assert [(r.file_path, r.op) for r in out] == [("with", " U"), ("with", None), ("without", "I")]


def test_default_operation_matches_python_csv(spark, odd):
    import pandas as pd

    import brute
    from changeflow.plans import landing_reports
    lines = pd.read_parquet(f"{odd}/landing_lines.parquet")
    expected = brute.default_operations(lines)
    got = sorted((r.file_path, r.line_no, r.operation_type)
                 for r in landing_reports.default_operation(spark, odd).collect())
    assert got == expected


def test_field_counts_match_python_csv(spark, odd):
    import pandas as pd

    import brute
    lines = pd.read_parquet(f"{odd}/landing_lines.parquet")
    parsed = brute.landing_parse(lines)
    df = spark.read.parquet(f"{odd}/landing_lines.parquet")
    got = {(r.file_path, r.line_no): r.n for r in landing.with_headers(df)
           .select("file_path", "line_no", F.size("fields").alias("n")).collect()}
    expected = {(p, n): len(f) for p, (_, data) in parsed.items() for n, _, f in data}
    assert got == expected


field_text = st.text(alphabet=st.sampled_from(list('ab ,"\t-x1')), min_size=0, max_size=6)


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(fields=st.lists(field_text, min_size=1, max_size=6))
def test_split_round_trips_python_csv_writer(spark, fields):
    import csv
    import io
    buf = io.StringIO()
    csv.writer(buf, lineterminator="").writerow(fields)
    line = buf.getvalue()
    got = spark.createDataFrame([(line,)], "line string").select(landing.field_values(F.col("line"))).first()[0]
    assert got == [f if f != "" else None for f in fields]
