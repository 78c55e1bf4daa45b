"""Parsing of fact cells, paths and timestamps, as native column expressions.

ANSI mode is on in Spark 4, so every cast here is a guarded ``try_cast``: a bad
cell becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.text import _col

# Type tags given by classify_value, in the order the rules are tried.
VALUE_TYPES = ["null", "date", "boolean", "int", "float", "text"]

AMOUNT_TYPE = "decimal(38,6)"

_ISO_DATE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_entity_id(c: Column | str) -> Column:
    """Company number with every space removed, read as a signed 64-bit integer."""
    compact = F.translate(_col(c), " ", "")
    return F.when(compact.rlike("^[+-]?[0-9]+\\z"), compact.try_cast("bigint"))


def parse_date(c: Column | str) -> Column:
    """Strict ISO date: the whole text is yyyy-MM-dd and a real calendar day."""
    c = _col(c)
    return F.when(c.rlike(_ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def day_from_text(c: Column | str) -> Column:
    """The day spelled by the leading yyyy-MM-dd of a timestamp, with no zone shift."""
    lead = F.regexp_extract(_col(c), "^([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    return F.when(lead != "", F.try_to_date(lead, "yyyy-MM-dd"))


def day_from_path(c: Column | str) -> Column:
    """The date of the folder named yyyy-MM-dd directly above a file."""
    folder = F.regexp_extract(_col(c), "(?:^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*$", 1)
    return F.when(folder != "", F.try_to_date(folder, "yyyy-MM-dd"))


def base_name(c: Column | str) -> Column:
    """The part of a path after its last '/'."""
    return F.regexp_extract(_col(c), "([^/]*)$", 1)


def fact_file_name(c: Column | str) -> Column:
    """Fact file name of a listed filing path: its '<d>-<d>-<d>.xml' name plus '.csv'."""
    name = F.regexp_extract(_col(c), "(?s)[A-Za-z0-9_]+/([0-9]+-[0-9]+-[0-9]+.xml)", 1)
    return F.concat(name, F.lit(".csv"))


def output_name(path: Column | str) -> Column:
    """Name of the fact file a stored filing converts to: '.gz' becomes '.xml', plus '.csv'."""
    return F.concat(F.regexp_replace(base_name(path), "\\.gz$", ".xml"), F.lit(".csv"))


def _strip_unicode_whitespace(c: Column) -> Column:
    return F.regexp_replace(c, "(?U)\\s", "")


def parse_locale_number(c: Column | str, locale: str = "danish") -> Column:
    """Read a number as decimal(38,6).

    ``danish``: whitespace and every '.' are dropped and ',' is the decimal
    mark. ``plain``: whitespace is dropped and '.' is the decimal mark. More
    than six decimals round half away from zero, as a decimal cast does.
    """
    compact = _strip_unicode_whitespace(_col(c))
    if locale == "danish":
        digits = F.translate(compact, ".", "")
        ok = digits.rlike("^[+-]?[0-9]+(,[0-9]+)?$")
        text = F.translate(digits, ",", ".")
    elif locale == "plain":
        ok = compact.rlike("^[+-]?[0-9]+(\\.[0-9]+)?$")
        text = compact
    else:
        raise ValueError(f"unknown locale {locale!r}")
    return F.when(ok, text.try_cast(AMOUNT_TYPE))


def classify_value(c: Column | str, locale: str = "danish") -> Column:
    """Type tag and typed forms of a cell, as a struct.

    With all whitespace removed the first rule that matches wins: null
    (null, empty or 'none'), date, boolean (any case), int or float (a number
    under the locale rule; int when whole), else text. ``as_text`` keeps the
    original cell, whitespace included, for text only.
    """
    c = _col(c)

    def classify(rest: Column, as_date: Column, number: Column) -> Column:
        lowered = F.lower(rest)
        value_type = (
            F.when(c.isNull() | (rest == "") | (rest == "none"), F.lit("null"))
            .when(as_date.isNotNull(), F.lit("date"))
            .when(lowered.isin("true", "false"), F.lit("boolean"))
            .when(number.isNotNull() & (number == F.floor(number)), F.lit("int"))
            .when(number.isNotNull(), F.lit("float"))
            .otherwise(F.lit("text"))
        )
        return F.struct(
            value_type.alias("value_type"),
            F.when(value_type == "date", as_date).alias("as_date"),
            F.when(value_type == "boolean", lowered == "true").alias("as_boolean"),
            F.when(value_type.isin("int", "float"), number).alias("as_number"),
            F.when(value_type == "text", c).alias("as_text"),
        )

    # Lambdas bind what they are given, so each cell is stripped and parsed once and not once for each use.
    parsed = F.transform(F.array(_strip_unicode_whitespace(c)), lambda rest: F.struct(
        rest.alias("rest"), parse_date(rest).alias("as_date"), parse_locale_number(rest, locale).alias("number")))
    return F.get(F.transform(parsed, lambda p: classify(p["rest"], p["as_date"], p["number"])), F.lit(0))


def split_dimensions(c: Column | str) -> Column:
    """Dimension list text to an array of axis and member names.

    Keeps letters and digits of any script, '_', '.', ',' and ':', then splits
    at every ','. Null gives an empty array and '' gives [''].
    """
    kept = F.regexp_replace(_col(c), "[^\\p{L}\\p{Nd}_.,:]", "")
    return F.coalesce(F.split(kept, ","), F.array().cast("array<string>"))


def fold_dimensions(*cols: Column | str) -> Column:
    """The non-null cells among the dimension columns, in order, as one array."""
    return F.coalesce(
        F.array_compact(F.array(*[_col(c) for c in cols])),
        F.array().cast("array<string>"),
    )
