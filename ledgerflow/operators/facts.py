"""Row-level operators over the exported fact rows.

A fact row is one line of a converted fact file, keyed by (file, line). A file
that was picked up twice repeats all its rows, so most operators first reduce
to one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import (
    decode_char_refs,
    drop_whitespace_runs,
    encode_char_refs,
    fold_dimensions,
    parse_date,
    parse_entity_id,
    parse_locale_number,
    replace_many,
    safe_length,
    split_dimensions,
    strip_markup,
    strip_newlines,
    strip_unit_prefix,
)
from ledgerflow.functions.parse import classify_value
from ledgerflow.tables import FACT_ROW_KEY


def distinct_rows(fact_rows: DataFrame, *cols) -> DataFrame:
    """One row per (file, line), projected to ``cols`` (default: all columns).

    Rows sharing a key are copies of one line (a file picked up twice), so
    a plain distinct over the projection equals deduplication by key. It
    plans as a hash aggregate on the projected columns only, where a
    keep-first deduplication would sort whole rows.
    """
    if not cols:
        return fact_rows.distinct()
    return fact_rows.select(*FACT_ROW_KEY, *cols).distinct()


def filter_valid_ids(fact_rows: DataFrame) -> DataFrame:
    """Rows whose company number is numeric, projected to what the account pivot needs."""
    return distinct_rows(
        fact_rows,
        "name",
        parse_entity_id("entity_identifier").alias("entity_id"),
        "value",
        "unit_ref",
        "start",
        "end_instant",
    ).where(F.col("entity_id").isNotNull())


def valid_fact_values(fact_rows: DataFrame, distinct: bool = True) -> DataFrame:
    """Valid-id rows with the value cleaned as the account pivot compares it.

    ``distinct=False`` skips the reduction to one row per (file, line), which
    is safe for order- and repeat-insensitive aggregates such as max.
    """
    cols = [
        "name",
        parse_entity_id("entity_identifier").alias("entity_id"),
        drop_whitespace_runs("value").alias("value"),
        "unit_ref",
        "start",
        "end_instant",
    ]
    rows = distinct_rows(fact_rows, *cols) if distinct else fact_rows.select(*FACT_ROW_KEY, *cols)
    return rows.where(F.col("entity_id").isNotNull())


def lookup_facts(fact_rows: DataFrame, name: str, entity: str) -> DataFrame:
    """All rows one company reported for one concept, matched exactly."""
    matched = fact_rows.where((F.col("name") == name) & (F.col("entity_identifier") == entity))
    return distinct_rows(matched, "start", "end_instant", "unit_ref", "value")


def _per_row(fact_rows: DataFrame, *cols) -> DataFrame:
    return distinct_rows(fact_rows, *cols)


def strip_newlines_rows(fact_rows: DataFrame) -> DataFrame:
    return _per_row(fact_rows, strip_newlines("value").alias("value"))


def drop_whitespace_runs_rows(fact_rows: DataFrame) -> DataFrame:
    return _per_row(fact_rows, drop_whitespace_runs("value").alias("value"))


def strip_markup_rows(fact_rows: DataFrame) -> DataFrame:
    return _per_row(fact_rows, strip_markup("value").alias("value"))


def encode_char_refs_rows(fact_rows: DataFrame) -> DataFrame:
    return _per_row(fact_rows, encode_char_refs("value").alias("value"))


def decode_char_refs_rows(fact_rows: DataFrame) -> DataFrame:
    return _per_row(fact_rows, decode_char_refs("value").alias("value"))


def replace_many_rows(fact_rows: DataFrame, pairs) -> DataFrame:
    return _per_row(fact_rows, replace_many("value", pairs).alias("value"))


def safe_length_rows(fact_rows: DataFrame) -> DataFrame:
    return _per_row(fact_rows, safe_length("value").alias("length"))


def strip_unit_prefix_rows(fact_rows: DataFrame) -> DataFrame:
    return _per_row(fact_rows, strip_unit_prefix("unit_ref").alias("unit"))


def parse_date_rows(fact_rows: DataFrame) -> DataFrame:
    return _per_row(
        fact_rows,
        parse_date("start").alias("start_date"),
        parse_date("end_instant").alias("end_date"),
    )


def parse_locale_number_rows(fact_rows: DataFrame, locale: str = "danish") -> DataFrame:
    return _per_row(fact_rows, parse_locale_number("value", locale).alias("number"))


def fold_dimensions_rows(fact_rows: DataFrame) -> DataFrame:
    return _per_row(fact_rows, fold_dimensions("dimensions", "overflow").alias("dims"))


def split_dimensions_rows(fact_rows: DataFrame) -> DataFrame:
    return _per_row(fact_rows, split_dimensions("dimensions").alias("dims"))


def classify_value_rows(fact_rows: DataFrame) -> DataFrame:
    return _per_row(fact_rows, "value").select("file", "line", classify_value("value").alias("c")).select(
        "file", "line", "c.value_type", "c.as_date", "c.as_boolean",
        F.col("c.as_number").alias("as_number"), "c.as_text",
    )


def parse_entity_ids(fact_rows: DataFrame) -> DataFrame:
    """One row per distinct non-null company number text with its parsed integer."""
    return (
        fact_rows.select("entity_identifier")
        .where(F.col("entity_identifier").isNotNull())
        .distinct()
        .select("entity_identifier", parse_entity_id("entity_identifier").alias("entity_id"))
    )


def non_numeric_residue(df: DataFrame, column: str = "value") -> DataFrame:
    """Distinct first runs of non-digit characters; '' for all-digit values."""
    return (
        df.where(F.col(column).isNotNull())
        .select(F.regexp_extract(F.col(column), "[^0-9]+", 0).alias("residue"))
        .distinct()
    )


def top_distinct_values(df: DataFrame, column: str = "value", n: int = 10) -> DataFrame:
    """The n greatest distinct non-null values by code point, ranked from 1."""
    top = (
        df.where(F.col(column).isNotNull())
        .select(F.col(column).alias("value"))
        .distinct()
        .orderBy(F.desc("value"))
        .limit(n)
    )
    # At most n rows reach this single-partition ranking.
    return top.select(
        F.row_number().over(_desc_value_window()).cast("int").alias("rank"), "value"
    )


def _desc_value_window():
    from pyspark.sql import Window

    return Window.orderBy(F.desc("value"))


def normalize_facts(fact_rows: DataFrame, encode: bool = True) -> DataFrame:
    """Type raw fact rows in one projection.

    Non-ASCII text becomes character references (dimensions excepted), the
    company number becomes a bigint, dimensions an array, period bounds dates
    and units lose their prefix; the value loses tabs and tags and its length
    is measured after that. Line breaks are kept.
    """
    enc = encode_char_refs if encode else (lambda c: F.col(c) if isinstance(c, str) else c)
    value = strip_markup(enc("value"))
    return distinct_rows(
        fact_rows,
        enc("name").alias("name"),
        enc("dec").alias("decimals"),
        enc("prec").alias("precision"),
        enc("lang").alias("lang"),
        strip_unit_prefix(enc("unit_ref")).alias("unit"),
        enc("context_ref").alias("context_ref"),
        parse_entity_id("entity_identifier").alias("entity_id"),
        parse_date("start").alias("period_start"),
        parse_date("end_instant").alias("period_end"),
        value.alias("value"),
        split_dimensions("dimensions").alias("dimensions"),
        safe_length(value).alias("value_length"),
    )


def clean_fact_files(fact_rows: DataFrame, encode: bool = True) -> DataFrame:
    """The typed fact table: every text cell loses CR and LF, then normalize_facts."""
    text_cols = [f.name for f in fact_rows.schema.fields if f.dataType.simpleString() == "string"]
    stripped = fact_rows.select(
        *[strip_newlines(c).alias(c) if c in text_cols and c != "file" else F.col(c)
          for c in fact_rows.columns]
    )
    return normalize_facts(stripped, encode=encode)
