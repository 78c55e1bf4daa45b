"""Cleaning jobs over the exported fact rows: one row per (file, line).

Each job takes a SparkSession and the folder holding the tables. The
reference SQL beside a job states its result in DuckDB's dialect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import HTML_ESCAPES, day_from_path
from ledgerflow.operators import facts as fx
from ledgerflow.operators import ingest as ing
from ledgerflow.operators import validate as val
from ledgerflow.plans.sql import DISTINCT_FACT_ROWS, ENTITY_ID, UNICODE_SPACE, danish_number, encode_refs, normalized_facts, strict_date, value_kind
from ledgerflow.sources import files as io
from ledgerflow.tables import materialize, read_table, scratch_path


def _facts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fact_rows")


def _per_row_sql(expr: str, alias: str) -> str:
    return f"SELECT file, line, {expr} AS {alias} FROM {DISTINCT_FACT_ROWS}"


def strip_newlines(spark: SparkSession, root: str) -> DataFrame:
    """Fact values without CR and LF."""
    return fx.strip_newlines_rows(_facts(spark, root))


STRIP_NEWLINES_SQL = _per_row_sql("regexp_replace(value, '[\\r\\n]', '', 'g')", "value")


def drop_whitespace_runs(spark: SparkSession, root: str) -> DataFrame:
    """Fact values with space-ending whitespace runs deleted, as the pivot compares them."""
    return fx.drop_whitespace_runs_rows(_facts(spark, root))


DROP_WHITESPACE_RUNS_SQL = _per_row_sql("regexp_replace(value, '[ \\t\\n\\x0B\\f\\r]+ ', '', 'g')", "value")


def strip_markup(spark: SparkSession, root: str) -> DataFrame:
    """Fact values without tabs and single-line tags."""
    return fx.strip_markup_rows(_facts(spark, root))


STRIP_MARKUP_SQL = _per_row_sql("regexp_replace(value, '<[^>\\n]*>|\\t', '', 'g')", "value")


def encode_char_refs(spark: SparkSession, root: str) -> DataFrame:
    """Fact values with non-ASCII characters as decimal character references."""
    return fx.encode_char_refs_rows(_facts(spark, root))


ENCODE_CHAR_REFS_SQL = _per_row_sql(encode_refs("value"), "value")


def decode_char_refs(spark: SparkSession, root: str) -> DataFrame:
    """Fact values with decimal character references decoded in one pass."""
    return fx.decode_char_refs_rows(_facts(spark, root))


DECODE_CHAR_REFS_SQL = _per_row_sql(
    "CASE WHEN value IS NULL THEN NULL ELSE array_to_string(list_transform("
    "regexp_extract_all(value, '&#[0-9]+;|&|[^&]+'), "
    "lambda t: CASE WHEN regexp_matches(t, '^&#[0-9]{1,7};$') "
    "AND CAST(regexp_extract(t, '[0-9]+') AS INTEGER) <= 1114111 "
    "AND CAST(regexp_extract(t, '[0-9]+') AS INTEGER) NOT BETWEEN 55296 AND 57343 "
    "THEN chr(CAST(regexp_extract(t, '[0-9]+') AS INTEGER)) ELSE t END), '') END",
    "value",
)


def replace_many(spark: SparkSession, root: str) -> DataFrame:
    """Fact values with escaped markup undone by ordered literal replacements."""
    return fx.replace_many_rows(_facts(spark, root), HTML_ESCAPES)


REPLACE_MANY_SQL = _per_row_sql(
    "replace(replace(replace(value, '&lt;', '<'), '&gt;', '>'), '&amp;', '&')", "value"
)


def safe_length(spark: SparkSession, root: str) -> DataFrame:
    """Length of each fact value in code points, 0 when missing."""
    return fx.safe_length_rows(_facts(spark, root))


SAFE_LENGTH_SQL = _per_row_sql("coalesce(length(value), 0)::INT", "length")


def strip_unit_prefix(spark: SparkSession, root: str) -> DataFrame:
    """Units without their namespace prefixes."""
    return fx.strip_unit_prefix_rows(_facts(spark, root))


STRIP_UNIT_PREFIX_SQL = _per_row_sql("regexp_replace(unit_ref, '[A-Za-z0-9_]+:', '', 'g')", "unit")


def parse_entity_id(spark: SparkSession, root: str) -> DataFrame:
    """Each company number text with its parsed integer."""
    return fx.parse_entity_ids(_facts(spark, root))


PARSE_ENTITY_ID_SQL = f"""
SELECT DISTINCT entity_identifier, {ENTITY_ID} AS entity_id FROM fact_rows WHERE entity_identifier IS NOT NULL
"""


def parse_date(spark: SparkSession, root: str) -> DataFrame:
    """Period bounds parsed strictly as ISO dates."""
    return fx.parse_date_rows(_facts(spark, root))


PARSE_DATE_SQL = (
    f"SELECT file, line, {strict_date('start')} AS start_date, {strict_date('end_instant')} AS end_date "
    f"FROM {DISTINCT_FACT_ROWS}"
)


def parse_locale_number(spark: SparkSession, root: str) -> DataFrame:
    """Fact values read as Danish-formatted numbers."""
    return fx.parse_locale_number_rows(_facts(spark, root), "danish")


PARSE_LOCALE_NUMBER_SQL = _per_row_sql(danish_number("value"), "number")


def classify_value(spark: SparkSession, root: str) -> DataFrame:
    """Kind and typed form of each fact value."""
    return fx.classify_value_rows(_facts(spark, root))


_REST = f"regexp_replace(value, '{UNICODE_SPACE}', '', 'g')"
_KIND = value_kind("value")

CLASSIFY_VALUE_SQL = f"""
WITH k AS (SELECT file, line, value, {_KIND} AS value_type FROM {DISTINCT_FACT_ROWS})
SELECT file, line, value_type,
       CASE WHEN value_type = 'date' THEN {strict_date(_REST)} END AS as_date,
       CASE WHEN value_type = 'boolean' THEN lower({_REST}) = 'true' END AS as_boolean,
       CASE WHEN value_type IN ('int', 'float') THEN {danish_number(_REST)} END AS as_number,
       CASE WHEN value_type = 'text' THEN value END AS as_text
FROM k
"""


def fold_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Dimension text with the spare trailing cell folded in."""
    return fx.fold_dimensions_rows(_facts(spark, root))


FOLD_DIMENSIONS_SQL = _per_row_sql("list_filter([dimensions, overflow], lambda x: x IS NOT NULL)", "dims")


def split_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Dimension list text split into axis and member names."""
    return fx.split_dimensions_rows(_facts(spark, root))


SPLIT_DIMENSIONS_SQL = _per_row_sql(
    "CASE WHEN dimensions IS NULL THEN []::VARCHAR[] "
    "ELSE string_split(regexp_replace(dimensions, '[^\\p{L}\\p{Nd}_.,:]', '', 'g'), ',') END",
    "dims",
)


def normalize_facts(spark: SparkSession, root: str) -> DataFrame:
    """Typed fact lines: encoded text, parsed ids, dates, units and dimensions."""
    return fx.normalize_facts(_facts(spark, root))


NORMALIZE_FACTS_SQL = normalized_facts(DISTINCT_FACT_ROWS)

_TEXT = ["name", "dec", "prec", "lang", "unit_ref", "context_ref", "entity_identifier", "start",
         "end_instant", "value", "dimensions"]
_NO_BREAKS = ", ".join(f"regexp_replace({c}, '[\\r\\n]', '', 'g') AS {c}" for c in _TEXT)


def clean_fact_files(spark: SparkSession, root: str) -> DataFrame:
    """The typed fact table, with line breaks removed first."""
    return fx.clean_fact_files(_facts(spark, root))


CLEAN_FACT_FILES_SQL = normalized_facts(f"(SELECT file, line, {_NO_BREAKS} FROM {DISTINCT_FACT_ROWS})")


def clean_fact_files_job(spark: SparkSession, fact_csv_root: str, facts_path: str,
                         rebuild: bool = False, cell_limit: int = 100_000,
                         row_limit: int = 1_000_000) -> DataFrame:
    """Read exported fact files, audit their sizes and store the typed facts.

    Returns the size findings (files with large cells or too many rows);
    ``rebuild`` overwrites the facts table, otherwise rows are appended.
    """
    from ledgerflow.operators.profile import size_audit

    raw = io.read_fact_csv(spark, fact_csv_root).withColumnRenamed("record", "line")
    rows = raw.withColumn("line", F.col("line") + 1).withColumn("overflow", F.lit(None).cast("string"))
    io.write_fact_parquet(fx.clean_fact_files(rows), facts_path, "overwrite" if rebuild else "append")
    audit = size_audit(rows, cell_limit, row_limit)
    return audit.where((F.col("large_cells") > 0) | F.col("too_many_rows"))


def validate_units(spark: SparkSession, root: str) -> DataFrame:
    """Fact lines whose unit the unit rules do not allow for their concept."""
    return val.validate_units(_facts(spark, root), read_table(spark, root, "unit_rules"))


VALIDATE_UNITS_SQL = f"""
WITH r AS (SELECT file, line, name, regexp_replace(unit_ref, '[A-Za-z0-9_]+:', '', 'g') AS unit
           FROM {DISTINCT_FACT_ROWS})
SELECT file, line, name, unit FROM r
WHERE name IN (SELECT name FROM unit_rules)
  AND NOT EXISTS (SELECT 1 FROM unit_rules u WHERE u.name = r.name AND u.unit = r.unit)
"""


def validate_calculations(spark: SparkSession, root: str) -> DataFrame:
    """Totals that differ from the weighted sum of their reported parts."""
    return val.validate_calculations(_facts(spark, root), read_table(spark, root, "calc_rules"))


def union_batches_of(spark: SparkSession, batch_paths: list[str]) -> DataFrame:
    """Per-day batches stored as Parquet folders, concatenated in one scan, repeats kept."""
    return spark.read.parquet(*batch_paths)


def upsert_current_facts(spark: SparkSession, root: str) -> DataFrame:
    """Fact lines of the current version of every filing only."""
    return ing.upsert_current_facts(_facts(spark, root))


UPSERT_CURRENT_FACTS_SQL = f"""
WITH f AS (SELECT DISTINCT file FROM fact_rows),
k AS (SELECT file, regexp_extract(file, '/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/[^/]*$', 1) AS day,
             regexp_replace(regexp_extract(file, '([^/]*)$', 1), '\\.xml\\.csv$', '') AS filing_key FROM f),
c AS (SELECT filing_key, file, row_number() OVER (PARTITION BY filing_key ORDER BY day DESC, file DESC) AS rk FROM k)
SELECT c.filing_key, r.file, r.line, r.name, r.context_ref, r.unit_ref, r.start, r.end_instant, r.value
FROM {DISTINCT_FACT_ROWS} r JOIN c ON r.file = c.file AND c.rk = 1
"""


def merge_current_facts_job(spark: SparkSession, stored_path: str, batch: DataFrame, merged_path: str) -> DataFrame:
    """Merge a batch of fact rows into the table at ``stored_path`` and write the result to ``merged_path``.

    The stored table stays as it was, so a run that stops halfway can simply be repeated.
    """
    return materialize(ing.merge_batch(spark.read.parquet(stored_path), batch), "merged-facts", merged_path)


def merge_current_facts(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """The stored current facts after one day's files were merged in twice.

    ``change`` tells what the first merge did with a row; the second changes nothing.
    """
    facts = _facts(spark, root)
    day = day or ing.latest_update_day(facts).first()["day"]
    of_day = ing.fact_file_day(F.col("file")).eqNullSafe(F.lit(day))
    stored, first, second = (scratch_path(spark, f"{name}-facts") for name in ("stored", "merged", "merged-again"))
    # In order, each table takes about half the space; the merges keep the order.
    ing.upsert_current_facts(facts.where(~of_day)).sortWithinPartitions("file", "line").write.parquet(stored)
    changes = merge_current_facts_job(spark, stored, facts.where(of_day), first).select("file", "line", "change")
    again = merge_current_facts_job(spark, first, facts.where(of_day), second)
    return again.drop("change").join(changes, ["file", "line"], "left").select(*again.columns)


MERGE_CURRENT_FACTS_SQL = f"""
WITH k AS (SELECT file, regexp_extract(file, '/([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/[^/]*$', 1) AS day,
                  regexp_replace(regexp_extract(file, '([^/]*)$', 1), '\\.xml\\.csv$', '') AS filing_key
           FROM (SELECT DISTINCT file FROM fact_rows)),
s AS (SELECT filing_key, min(day) AS first, max(day) AS last FROM k GROUP BY 1),
d AS (SELECT coalesce(max(last) FILTER (WHERE last > first), max(last)) AS day FROM s),
o AS (SELECT DISTINCT filing_key FROM k WHERE day <> (SELECT day FROM d))
SELECT u.*, CASE WHEN NOT contains(u.file, '/' || (SELECT day FROM d) || '/') THEN 'kept'
                 WHEN u.filing_key IN (SELECT filing_key FROM o) THEN 'replaced' ELSE 'new' END AS change
FROM ({UPSERT_CURRENT_FACTS_SQL}) u
"""


def write_fact_csv(spark: SparkSession, root: str) -> DataFrame:
    """Round trip of the fact rows through pipe-separated, fully quoted files."""
    path = scratch_path(spark, "fact-csv")
    io.write_fact_csv(fx.distinct_rows(_facts(spark, root)), path)
    return io.read_written_fact_csv(spark, path)


def write_fact_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Full rebuild of the cleaned facts, then an incremental append of the latest day."""
    path = scratch_path(spark, "facts-parquet")
    cleaned = fx.clean_fact_files(_facts(spark, root))
    io.write_fact_parquet(cleaned, path, "overwrite")
    day = day_from_path(F.col("file"))
    latest = cleaned.select(F.max(day)).scalar()
    io.write_fact_parquet(cleaned.where(day == latest), path, "append")
    back = spark.read.parquet(path)
    # Both copies of a line carry the same name and value, so they group with it.
    return back.groupBy("file", "line", "name", "value").agg(F.count(F.lit(1)).alias("copies")).select(
        "file", "line", "copies", "name", "value"
    )
