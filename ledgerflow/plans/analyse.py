"""Analysis jobs over the exported fact rows: the account pivot, its typing and coverage.

Each job takes a SparkSession and the folder holding the tables and returns
a DataFrame. Where SQL can state the result, the reference SQL in DuckDB's
dialect sits next to the job; its views carry the table names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import accounts as acc
from ledgerflow.operators import facts as fx
from ledgerflow.operators import inference as inf
from ledgerflow.operators import profile as prof
from ledgerflow.plans.sql import DISTINCT_FACT_ROWS, ENTITY_ID, VALID_FACTS, boolean_like, danish_like, kind_target, strict_date, strict_like, value_kind
from ledgerflow.sources.files import read_account_csv, write_account_csv
from ledgerflow.tables import materialize, read_table, scratch_path


def _facts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fact_rows")


def pivot_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Largest cleaned value per company and concept (the long account table)."""
    return acc.pivot_accounts(_facts(spark, root))


PIVOT_ACCOUNTS_SQL = f"""
SELECT entity_id, name, max(value) AS value FROM {VALID_FACTS} GROUP BY entity_id, name
"""


def write_wide_accounts(spark: SparkSession, root: str, path: str) -> dict[str, str]:
    """Write the wide account table as ';' CSV; returns column -> concept."""
    wide, columns = acc.wide_accounts(pivot_accounts(spark, root))
    write_account_csv(wide, path)
    return columns


def pivot_accounts_mode(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent cleaned value per company and concept, ties to the greatest."""
    return acc.pivot_accounts_mode(_facts(spark, root))


PIVOT_ACCOUNTS_MODE_SQL = f"""
WITH c AS (SELECT entity_id, name, value, count(*) AS n FROM {VALID_FACTS} GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY entity_id, name
        ORDER BY (value IS NULL), n DESC, value DESC) AS rk FROM c)
SELECT entity_id, name, value, CASE WHEN value IS NULL THEN NULL ELSE n END AS occurrences
FROM r WHERE rk = 1
"""


def pivot_accounts_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Largest cleaned value per company, period end and concept, keeping comparatives apart."""
    return acc.pivot_accounts_by_period(_facts(spark, root))


PIVOT_ACCOUNTS_BY_PERIOD_SQL = f"""
SELECT entity_id, {strict_date('end_instant')} AS period_end, name, max(value) AS value
FROM {VALID_FACTS} WHERE {strict_date('end_instant')} IS NOT NULL GROUP BY ALL
"""


def distinct_facts(spark: SparkSession, root: str) -> DataFrame:
    """Unique facts over company, concept, cleaned value, unit and period."""
    return acc.distinct_facts(_facts(spark, root))


DISTINCT_FACTS_SQL = f"""
SELECT DISTINCT name, entity_id, value, unit_ref, start, end_instant FROM {VALID_FACTS}
"""


def count_fact_occurrences(spark: SparkSession, root: str) -> DataFrame:
    """Lines reporting each company, concept, cleaned value, unit and period."""
    return acc.count_fact_occurrences(_facts(spark, root))


COUNT_FACT_OCCURRENCES_SQL = f"""
SELECT entity_id, name, value, start, end_instant, unit_ref, count(*) AS occurrences
FROM {VALID_FACTS} GROUP BY ALL
"""


def filter_valid_ids(spark: SparkSession, root: str) -> DataFrame:
    """Fact lines with a numeric company number, projected for the pivot."""
    return fx.filter_valid_ids(_facts(spark, root))


FILTER_VALID_IDS_SQL = f"""
SELECT file, line, name, {ENTITY_ID} AS entity_id, value, unit_ref, start, end_instant
FROM {DISTINCT_FACT_ROWS} WHERE {ENTITY_ID} IS NOT NULL
"""


def pivot_presence(spark: SparkSession, root: str) -> DataFrame:
    """Company-by-concept presence matrix as long rows of 1 and 0."""
    return acc.pivot_presence(_facts(spark, root))


PIVOT_PRESENCE_SQL = f"""
WITH v AS (SELECT DISTINCT entity_id, name FROM {VALID_FACTS}),
e AS (SELECT DISTINCT entity_id FROM v), n AS (SELECT DISTINCT name FROM v)
SELECT e.entity_id, n.name, CASE WHEN v.entity_id IS NULL THEN 0 ELSE 1 END AS present
FROM e CROSS JOIN n LEFT JOIN v ON v.entity_id = e.entity_id AND v.name = n.name
"""


def preview_accounts(spark: SparkSession, root: str) -> DataFrame:
    """All account cells of the ten smallest company numbers."""
    return acc.preview_accounts(_facts(spark, root), n=10)


PREVIEW_ACCOUNTS_SQL = f"""
WITH p AS ({PIVOT_ACCOUNTS_SQL}),
k AS (SELECT DISTINCT entity_id FROM p ORDER BY entity_id LIMIT 10)
SELECT p.* FROM p WHERE entity_id IN (SELECT entity_id FROM k)
"""


_COVERAGE = f"""
WITH v AS (SELECT DISTINCT entity_id, name FROM {VALID_FACTS}),
t AS (SELECT count(DISTINCT entity_id) AS total FROM v),
c AS (SELECT name, count(*) AS companies FROM v GROUP BY name),
b AS (SELECT name, companies::DOUBLE / total AS mean,
        CASE WHEN companies * 5 >= total * 4 THEN 0.8 WHEN companies * 5 >= total * 3 THEN 0.6
             WHEN companies * 5 >= total * 2 THEN 0.4 WHEN companies * 5 >= total THEN 0.2
             ELSE 0.0 END::DOUBLE AS band
      FROM c, t)
"""


def feature_means(spark: SparkSession, root: str) -> DataFrame:
    """Share of companies reporting each concept."""
    return prof.feature_means(_facts(spark, root))


FEATURE_MEANS_SQL = _COVERAGE + "SELECT name, mean FROM b"


def coverage_bands(spark: SparkSession, root: str) -> DataFrame:
    """Each concept's coverage and its band of width 0.2."""
    return prof.coverage_bands(_facts(spark, root))


COVERAGE_BANDS_SQL = _COVERAGE + "SELECT name, mean, band, band = (SELECT min(band) FROM b) AS lowest FROM b"


def coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """Number of concepts per coverage band."""
    return prof.coverage_report(prof.coverage_bands(_facts(spark, root)))


COVERAGE_REPORT_SQL = _COVERAGE + (
    "SELECT band, count(*) AS concepts, band = (SELECT min(band) FROM b) AS lowest FROM b GROUP BY band"
)


def approx_concept_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based companies and share per concept, for very large inputs."""
    return prof.approx_concept_coverage(_facts(spark, root))


def clean_label(spark: SparkSession, root: str) -> DataFrame:
    """Plain chart label for each concept's generated mean column."""
    return prof.clean_labels(_facts(spark, root))


CLEAN_LABEL_SQL = """
SELECT name, regexp_replace(regexp_replace('avg(' || name || ')', '(?s)^(?:avg|type)\\((.*)\\)$', '\\1'),
                            '[^\\p{L}\\p{Nd}_]', '', 'g') AS label
FROM (SELECT DISTINCT name FROM fact_rows)
"""


def column_type_profile(spark: SparkSession, root: str) -> DataFrame:
    """Kinds of values held by each concept's account cells."""
    return inf.column_type_profile(pivot_accounts(spark, root))


_PROFILE = f"""
WITH p AS ({PIVOT_ACCOUNTS_SQL}),
c AS (SELECT entity_id, name, value, {value_kind('value')} AS kind FROM p),
t AS (SELECT name, list_sort(list_distinct(coalesce(list(kind) FILTER (WHERE kind <> 'null'), []))) AS types
      FROM c GROUP BY name)
"""

COLUMN_TYPE_PROFILE_SQL = _PROFILE + "SELECT name, len(types)::INT AS n_types, types FROM t"


def infer_schema(spark: SparkSession, root: str) -> DataFrame:
    """One target column type per concept."""
    return inf.infer_schema(column_type_profile(spark, root))


INFER_SCHEMA_SQL = _PROFILE + f"SELECT name, {kind_target('types')} AS target_type FROM t"


def type_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Kinds of values and target type per concept of the account table."""
    return inf.type_accounts(pivot_accounts(spark, root))


TYPE_ACCOUNTS_SQL = _PROFILE + f"SELECT name, len(types)::INT AS n_types, types, {kind_target('types')} AS target_type FROM t"


def apply_schema(spark: SparkSession, root: str) -> DataFrame:
    """Every account cell typed by its concept's inferred type.

    The pivot and the per-concept types are written once, so the pivot runs once and
    the planner knows how small the types are when it joins them to the cells.
    """
    accounts = materialize(pivot_accounts(spark, root), "accounts")
    return inf.apply_schema(accounts, materialize(inf.type_accounts(accounts), "account-types"))


APPLY_SCHEMA_SQL = _PROFILE + f"""
, y AS (SELECT c.entity_id, c.name, c.value, c.kind, {kind_target('t.types')} AS target_type
        FROM c JOIN t ON c.name = t.name)
SELECT entity_id, name, target_type,
       CASE WHEN target_type = 'bigint' AND kind = 'int'
            THEN CAST({danish_like('value')} AS BIGINT) END AS as_bigint,
       CASE WHEN target_type = 'decimal(38,6)' AND kind IN ('int', 'float') THEN {danish_like('value')} END AS as_decimal,
       CASE WHEN target_type = 'date' AND kind = 'date' THEN {strict_like('value')} END AS as_date,
       CASE WHEN target_type = 'boolean' AND kind = 'boolean' THEN {boolean_like('value')} END AS as_boolean,
       CASE WHEN target_type = 'string' THEN value END AS as_string
FROM y
"""


def select_typed_columns(spark: SparkSession, root: str) -> DataFrame:
    """Concepts whose target type is not text, with their positions."""
    return inf.select_typed_columns(type_accounts(spark, root))


SELECT_TYPED_COLUMNS_SQL = _PROFILE + f"""
SELECT (row_number() OVER (ORDER BY name) - 1)::INT AS position, name, target_type
FROM (SELECT name, {kind_target('types')} AS target_type FROM t) WHERE target_type <> 'string'
"""


def write_typed_accounts(spark: SparkSession, root: str, path: str) -> None:
    """Rewrite the wide table with every concept column cast to its target type."""
    accounts = materialize(pivot_accounts(spark, root), "accounts")
    types = materialize(inf.type_accounts(accounts), "account-types")
    # One row per concept: the columns of the wide table.
    targets = {r["name"]: r["target_type"] for r in types.where("name IS NOT NULL").collect()}
    targets = dict(sorted(targets.items()))
    typed = inf.wide_typed(inf.apply_schema(accounts.where("name IS NOT NULL"), types), targets, acc.unique_column_names(list(targets)))
    write_account_csv(typed, path)


def scan_account_csv(spark: SparkSession, root: str) -> DataFrame:
    """Round trip of the wide account table through ';' CSV, back to one row per cell."""
    path = scratch_path(spark, "accounts-csv")
    columns = write_wide_accounts(spark, root, path)
    wide = read_account_csv(spark, path)
    return acc.long_accounts(wide, columns)


def group_summary(spark: SparkSession, root: str) -> DataFrame:
    """Counts and distinct counts of concept and unit per (concept, unit) group."""
    rows = fx.distinct_rows(_facts(spark, root), "name", "unit_ref")
    return prof.group_summary(rows, ["name", "unit_ref"], ["count", "count_distinct"])


GROUP_SUMMARY_SQL = f"""
SELECT name, unit_ref, count(name) AS count_name, count(unit_ref) AS count_unit_ref,
       count(DISTINCT name) AS count_distinct_name, count(DISTINCT unit_ref) AS count_distinct_unit_ref
FROM {DISTINCT_FACT_ROWS} GROUP BY name, unit_ref
"""


def size_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows, longest cell and oversized cells per fact file."""
    return prof.size_audit(_facts(spark, root))


_TEXT_COLS = ["name", "dec", "prec", "lang", "unit_ref", "context_ref", "entity_identifier",
              "start", "end_instant", "value", "dimensions", "overflow"]
_LENS = ", ".join(f"coalesce(length(regexp_replace({c}, '[\\r\\n]', '', 'g')), 0)" for c in _TEXT_COLS)

SIZE_AUDIT_SQL = f"""
WITH r AS (SELECT file, [{_LENS}] AS lens FROM {DISTINCT_FACT_ROWS})
SELECT file, count(*) + 1 AS rows, max(list_max(lens))::INT AS max_cell,
       sum(len(list_filter(lens, lambda x: x >= 100000)))::BIGINT AS large_cells,
       count(*) + 1 > 1000000 AS too_many_rows
FROM r GROUP BY file
"""


def nest_accounts(spark: SparkSession, root: str) -> DataFrame:
    """One record per fact file holding its facts in line order."""
    return prof.nest_accounts(_facts(spark, root))


def lookup_facts(spark: SparkSession, root: str) -> DataFrame:
    """Every line one company reported for one concept."""
    return fx.lookup_facts(_facts(spark, root), name="fsa:Revenue", entity="99999990")


LOOKUP_FACTS_SQL = f"""
SELECT file, line, start, end_instant, unit_ref, value FROM {DISTINCT_FACT_ROWS}
WHERE name = 'fsa:Revenue' AND entity_identifier = '99999990'
"""


def top_distinct_values(spark: SparkSession, root: str) -> DataFrame:
    """The ten greatest distinct fact values, ranked."""
    return fx.top_distinct_values(_facts(spark, root), "value", 10)


TOP_DISTINCT_VALUES_SQL = """
SELECT row_number() OVER (ORDER BY value DESC)::INT AS rank, value
FROM (SELECT DISTINCT value FROM fact_rows WHERE value IS NOT NULL ORDER BY value DESC LIMIT 10)
"""


def non_numeric_residue(spark: SparkSession, root: str) -> DataFrame:
    """Distinct leading non-digit fragments of fact values."""
    return fx.non_numeric_residue(_facts(spark, root), "value")


NON_NUMERIC_RESIDUE_SQL = """
SELECT DISTINCT regexp_extract(value, '[^0-9]+', 0) AS residue FROM fact_rows WHERE value IS NOT NULL
"""


def lowest_band_labels(spark: SparkSession, root: str) -> DataFrame:
    """Concepts of the lowest coverage band with their chart labels."""
    return prof.lowest_band_labels(prof.coverage_bands(_facts(spark, root)))

