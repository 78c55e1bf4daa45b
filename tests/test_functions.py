"""Hand-written cases for the column functions, one per rule they implement."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerflow import functions as fn
from ledgerflow.functions.parse import classify_value


def one(spark, expr, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


@pytest.mark.parametrize("value,expected", [
    ("a\r\nb", "ab"), ("a\rb\n", "ab"), (None, None), ("", ""),
])
def test_strip_newlines(spark, value, expected):
    assert one(spark, fn.strip_newlines("s"), value) == expected


@pytest.mark.parametrize("value,expected", [
    ("a b", "a b"), ("a  b", "ab"), ("a \tb", "a \tb"), ("a  \tb", "a\tb"),
    ("x\t b", "xb"), (None, None), ("   ", ""),
])
def test_drop_whitespace_runs(spark, value, expected):
    assert one(spark, fn.drop_whitespace_runs("s"), value) == expected


@pytest.mark.parametrize("value,expected", [
    ("<p>a\tb</p>", "ab"), ("<p\n>a", "<p\n>a"), (None, None),
    ("&lt;p&gt;x&amp;", "&lt;p&gt;x&amp;"), ("a < b", "a < b"), ("<a<b>c", "c"),
])
def test_strip_markup(spark, value, expected):
    assert one(spark, fn.strip_markup("s"), value) == expected


@pytest.mark.parametrize("value,expected", [
    ("ø€", "&#248;&#8364;"), ("😀", "&#128512;"), ("plain", "plain"), (None, None), ("", ""),
    ("Grøn drift", "Gr&#248;n drift"),
])
def test_encode_char_refs(spark, value, expected):
    assert one(spark, fn.encode_char_refs("s"), value) == expected


@pytest.mark.parametrize("value,expected", [
    ("&#8364;", "€"), ("&#38;#65; &#65;", "&#65; A"), ("&amp;", "&amp;"),
    ("&#9999999;", "&#9999999;"), ("&#x41;", "&#x41;"), ("&#55296;", "&#55296;"),
    ("&#128512;", "😀"), (None, None), ("a&b", "a&b"),
])
def test_decode_char_refs(spark, value, expected):
    assert one(spark, fn.decode_char_refs("s"), value) == expected


@settings(max_examples=30, deadline=None)
@given(st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40).filter(lambda t: "&#" not in t))
def test_decode_undoes_encode(spark, text):
    encoded = one(spark, fn.encode_char_refs("s"), text)
    assert all(ord(ch) < 128 for ch in encoded)
    assert one(spark, fn.decode_char_refs("s"), encoded) == text


def test_replace_many_sees_previous_output(spark):
    assert one(spark, fn.replace_many("s", [("a", "b"), ("b", "c")]), "ab") == "cc"
    assert one(spark, fn.replace_many("s", fn.HTML_ESCAPES), "&amp;lt;") == "&lt;"


@pytest.mark.parametrize("value,expected", [("abc", 3), (None, 0), ("😀", 1), ("", 0)])
def test_safe_length(spark, value, expected):
    assert one(spark, fn.safe_length("s"), value) == expected


@pytest.mark.parametrize("value,expected", [
    ("iso4217:DKK", "DKK"), ("xbrli:shares", "shares"), ("", ""), (None, None),
    ("iso4217:DKK/xbrli:shares", "DKK/shares"),
])
def test_strip_unit_prefix(spark, value, expected):
    assert one(spark, fn.strip_unit_prefix("s"), value) == expected


@pytest.mark.parametrize("value,expected", [
    ("10 00 00 01", 10000001), ("DK1", None), ("-5", -5), ("+7", 7), ("1.0", None),
    ("99999999999999999999", None), (" 10306281", 10306281), ("1\t2", None), (None, None),
])
def test_parse_entity_id(spark, value, expected):
    assert one(spark, fn.parse_entity_id("s"), value) == expected


@pytest.mark.parametrize("value,expected", [
    ("2015-12-31", dt.date(2015, 12, 31)), ("2015-02-30", None), ("2015-1-3", None),
    ("31-12-2015", None), ("2015-12-31 ", None), ("2015-12-31Z", None), ("", None), (None, None),
])
def test_parse_date(spark, value, expected):
    assert one(spark, fn.parse_date("s"), value) == expected


@pytest.mark.parametrize("value,expected", [
    ("2016-04-01T00:30:00+02:00", dt.date(2016, 4, 1)), ("2017-06-16T06:00:51.155+01:00", dt.date(2017, 6, 16)),
    ("2016-02-30T00:00:00Z", None), ("x2016-04-01", None), (None, None),
])
def test_day_from_text(spark, value, expected):
    assert one(spark, fn.day_from_text("s"), value) == expected


@pytest.mark.parametrize("value,expected", [
    ("/d/2016-04-01/2015-01-0110000001.xml", "2015-01-0110000001.xml.csv"),
    ("/xml/2016-04-01/2015-01-0110000001.xml", "2015-01-0110000001.xml.csv"),
    ("no match", ".csv"),
])
def test_fact_file_name(spark, value, expected):
    assert one(spark, fn.fact_file_name("s"), value) == expected


@pytest.mark.parametrize("value,expected", [
    ("/filings/2016-04-01/2015-01-0110000001.gz", "2015-01-0110000001.xml.csv"),
    ("/filings/2016-04-01/2015-01-0110000001.xml", "2015-01-0110000001.xml.csv"),
])
def test_output_name(spark, value, expected):
    assert one(spark, fn.output_name("s"), value) == expected


@pytest.mark.parametrize("value,locale,expected", [
    ("1.234,56", "danish", Decimal("1234.56")), ("-1.000", "danish", Decimal("-1000")),
    ("12.5", "danish", Decimal("125")), ("12.5", "plain", Decimal("12.5")), ("1 000", "danish", Decimal("1000")),
    ("1,2345678", "danish", Decimal("1.234568")), ("1,2", "plain", None), ("abc", "danish", None),
    ("1 000", "danish", Decimal("1000")),
])
def test_parse_locale_number(spark, value, locale, expected):
    got = one(spark, fn.parse_locale_number("s", locale), value)
    assert (got is None and expected is None) or got == expected


@pytest.mark.parametrize("value,kind", [
    ("none", "null"), ("", "null"), (" ", "null"), (None, "null"), ("2015-12-31", "date"),
    ("true", "boolean"), ("FALSE", "boolean"), ("Trueman", "text"), ("1.000", "int"),
    ("0,25", "float"), ("1", "int"), ("yes", "text"), ("2015-02-30", "text"), ("None", "text"),
])
def test_classify_value(spark, value, kind):
    got = one(spark, fn.classify_value("s"), value)
    assert got["value_type"] == kind
    if kind == "text":
        assert got["as_text"] == value
    else:
        assert got["as_text"] is None


def test_fold_dimensions(spark):
    df = spark.createDataFrame([("d1", "m1, d2"), (None, None), ("", None)], "a string, b string")
    got = [r["x"] for r in df.select(fn.fold_dimensions("a", "b").alias("x")).collect()]
    assert got == [["d1", "m1, d2"], [], [""]]


@pytest.mark.parametrize("value,expected", [
    ("['a:X', 'b:Y-z']", ["a:X", "b:Yz"]), (None, []), ("", [""]), ("['x:Ø']", ["x:Ø"]),
])
def test_split_dimensions(spark, value, expected):
    assert one(spark, fn.split_dimensions("s"), value) == expected


@pytest.mark.parametrize("value,expected", [
    ("avg(fsa:Assets)", "fsaAssets"), ("type(x-y)", "xy"), ("fsa:avgCost", "fsaavgCost"),
])
def test_clean_label(spark, value, expected):
    assert one(spark, fn.clean_label("s"), value) == expected


def test_vector_functions(spark):
    df = spark.createDataFrame(
        [([1.0, 1.0, 1.0], [2.0, 4.0, 6.1]), ([-1.5, None], [1.0, 2.0]), ([1.0], [1.0, 2.0])],
        "a array<double>, b array<double>",
    )
    rows = df.select(fn.vector_abs("a").alias("abs"), fn.vector_multiply("a", "b").alias("mul")).collect()
    assert rows[0]["abs"] == [1.0, 1.0, 1.0]
    assert rows[0]["mul"] == pytest.approx([2.0, 4.0, 6.1])
    assert rows[1]["abs"] == [1.5, None]
    assert rows[2]["mul"] is None


def test_sparse_add_positive(spark):
    df = spark.createDataFrame(
        [({0: 1.0, 2: 3.0}, {0: -2.0, 1: 4.0}), ({0: 1.0, 2: 3.0}, {0: 2.0, 1: 4.0, 2: 6.1})],
        "a map<int,double>, b map<int,double>",
    )
    got = [r["s"] for r in df.select(fn.sparse_add_positive("a", "b").alias("s")).collect()]
    assert got[0] == {1: 4.0, 2: 3.0}
    assert got[1] == pytest.approx({0: 3.0, 1: 4.0, 2: 9.1})


def test_dense_to_sparse(spark):
    df = spark.createDataFrame([([0.0, 2.5, 0.0, -1.0],)], "v array<float>")
    assert df.select(fn.dense_to_sparse("v").alias("m")).first()["m"] == {1: 2.5, 3: -1.0}


def test_no_python_in_column_functions(spark):
    df = spark.createDataFrame([("a",)], "s string")
    plan = df.select(
        fn.encode_char_refs("s"), fn.decode_char_refs("s"), fn.classify_value("s"),
        fn.split_dimensions("s"), fn.strip_markup("s"),
    )._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_classify_value_parses_each_cell_once(spark):
    cells = spark.createDataFrame([("1.234,5",)], "value string").select(classify_value("value").alias("c")).select("c.*")
    plan = cells._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(value") == 1
