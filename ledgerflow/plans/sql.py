"""Shared fragments of the reference SQL (DuckDB dialect) used to check the jobs.

DuckDB replaces only the first regex match unless given 'g', and RE2 has
no Unicode-property shorthands beyond \\p{L} and \\p{N}; the fragments below
spell out exactly the rules the Spark expressions implement.
"""

ENTITY_ID = (
    "CASE WHEN regexp_matches(replace(entity_identifier, ' ', ''), '^[+-]?[0-9]+$') "
    "THEN TRY_CAST(replace(entity_identifier, ' ', '') AS BIGINT) END"
)

CLEAN_VALUE = "regexp_replace(value, '[ \\t\\n\\x0B\\f\\r]+ ', '', 'g')"

DISTINCT_FACT_ROWS = "(SELECT DISTINCT ON (file, line) * FROM fact_rows)"

VALID_FACTS = f"""(
  SELECT file, line, name, {ENTITY_ID} AS entity_id, {CLEAN_VALUE} AS value,
         unit_ref, start, end_instant
  FROM {DISTINCT_FACT_ROWS}
  WHERE {ENTITY_ID} IS NOT NULL
)"""


def strict_date(col: str) -> str:
    return (
        f"CASE WHEN regexp_matches({col}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
        f"THEN TRY_CAST(TRY_STRPTIME({col}, '%Y-%m-%d') AS DATE) END"
    )


def leading_day(col: str) -> str:
    lead = f"regexp_extract({col}, '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1)"
    return f"CASE WHEN {lead} <> '' THEN TRY_CAST(TRY_STRPTIME({lead}, '%Y-%m-%d') AS DATE) END"


def base_name(col: str) -> str:
    return f"regexp_extract({col}, '([^/]*)$', 1)"


def output_name(col: str) -> str:
    return f"(regexp_replace({base_name(col)}, '\\.gz$', '.xml') || '.csv')"


def fact_file_name(col: str) -> str:
    return f"(regexp_extract({col}, '(?s)[A-Za-z0-9_]+/([0-9]+-[0-9]+-[0-9]+.xml)', 1) || '.csv')"


def clean_taxonomy(col: str) -> str:
    return f"NULLIF(regexp_replace({col}, '\\s+$', ''), '')"


# Unicode White_Space, spelled out because RE2's \\s is ASCII-only.
UNICODE_SPACE = (
    "[\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)


def encode_refs(col: str) -> str:
    """Each non-ASCII character of ``col`` as '&#<code point>;'."""
    return (
        f"CASE WHEN {col} IS NULL THEN NULL ELSE array_to_string(list_transform("
        f"regexp_extract_all({col}, '[\\x00-\\x7F]+|[^\\x00-\\x7F]'), "
        f"lambda t: CASE WHEN unicode(t) < 128 THEN t ELSE '&#' || unicode(t) || ';' END), '') END"
    )


def danish_number(col: str) -> str:
    """``col`` read as a Danish-formatted decimal(38,6), or null."""
    digits = f"replace(regexp_replace({col}, '{UNICODE_SPACE}', '', 'g'), '.', '')"
    return (
        f"CASE WHEN regexp_matches({digits}, '^[+-]?[0-9]+(,[0-9]+)?$') "
        f"THEN TRY_CAST(replace({digits}, ',', '.') AS DECIMAL(38,6)) END"
    )


def entity_id_of(col: str) -> str:
    return (
        f"CASE WHEN regexp_matches(replace({col}, ' ', ''), '^[+-]?[0-9]+$') "
        f"THEN TRY_CAST(replace({col}, ' ', '') AS BIGINT) END"
    )


def normalized_facts(source: str) -> str:
    """The typed fact table of the rows in ``source`` (one row per file and line)."""
    value = f"regexp_replace({encode_refs('value')}, '<[^>\\n]*>|\\t', '', 'g')"
    return f"""
SELECT file, line, {encode_refs('name')} AS name, {encode_refs('dec')} AS decimals,
       {encode_refs('prec')} AS precision, {encode_refs('lang')} AS lang,
       regexp_replace({encode_refs('unit_ref')}, '[A-Za-z0-9_]+:', '', 'g') AS unit,
       {encode_refs('context_ref')} AS context_ref, {entity_id_of('entity_identifier')} AS entity_id,
       {strict_date('start')} AS period_start, {strict_date('end_instant')} AS period_end,
       {value} AS value,
       CASE WHEN dimensions IS NULL THEN []::VARCHAR[]
            ELSE string_split(regexp_replace(dimensions, '[^\\p{{L}}\\p{{Nd}}_.,:]', '', 'g'), ',') END AS dimensions,
       coalesce(length({value}), 0)::INT AS value_length
FROM {source}
"""


def value_kind(col: str) -> str:
    """The classify_value kind of ``col``: null, date, boolean, int, float or text."""
    rest = f"regexp_replace({col}, '{UNICODE_SPACE}', '', 'g')"
    number = danish_number(rest)
    return (
        f"CASE WHEN {col} IS NULL OR {rest} IN ('', 'none') THEN 'null' "
        f"WHEN {strict_date(rest)} IS NOT NULL THEN 'date' "
        f"WHEN lower({rest}) IN ('true', 'false') THEN 'boolean' "
        f"WHEN {number} IS NOT NULL AND {number} = floor({number}) THEN 'int' "
        f"WHEN {number} IS NOT NULL THEN 'float' ELSE 'text' END"
    )


def kind_target(types: str) -> str:
    """Target column type for a sorted list of kinds."""
    return (
        f"CASE WHEN len({types}) = 1 THEN CASE {types}[1] WHEN 'int' THEN 'bigint' "
        f"WHEN 'float' THEN 'decimal(38,6)' WHEN 'date' THEN 'date' WHEN 'boolean' THEN 'boolean' "
        f"ELSE 'string' END WHEN {types} = ['float', 'int'] THEN 'decimal(38,6)' ELSE 'string' END"
    )


def _rest(col: str) -> str:
    return f"regexp_replace({col}, '{UNICODE_SPACE}', '', 'g')"


def danish_like(col: str) -> str:
    """The number of ``col`` as classify_value reads it (whitespace removed first)."""
    return danish_number(_rest(col))


def strict_like(col: str) -> str:
    return strict_date(_rest(col))


def boolean_like(col: str) -> str:
    return f"lower({_rest(col)}) = 'true'"
