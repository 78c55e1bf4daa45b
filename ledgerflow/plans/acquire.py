"""Acquisition jobs over the publication index and the stored filings.

Each job takes a SparkSession and the folder holding the tables. The
download itself is a distributed fetch over the manifest (see
``ledgerflow.sources.fetch``); everything else is joins on tables.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import functions as fn
from ledgerflow.operators import ingest as ing
from ledgerflow.operators import taxonomy as tax
from ledgerflow.plans import sql as sq
from ledgerflow.plans.sql import base_name, clean_taxonomy, leading_day
from ledgerflow.tables import read_stored, read_table


def _pubs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "publications")


def _docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "filing_docs")


DISTINCT_HITS = "(SELECT DISTINCT ON (hit_id) * FROM publications)"


def day_from_text(spark: SparkSession, root: str) -> DataFrame:
    """Publication day of each hit, read from its timestamp text."""
    return ing.publication_hits(_pubs(spark, root), fn.day_from_text("published_at").alias("day"))


DAY_FROM_TEXT_SQL = f"SELECT hit_id, {leading_day('published_at')} AS day FROM {DISTINCT_HITS}"


def filing_keys(spark: SparkSession, root: str) -> DataFrame:
    """Filing key of each hit: period start followed by company number."""
    key = ing.filing_key(F.col("period.start_date"), F.col("cvr_number"))
    return ing.publication_hits(_pubs(spark, root), key.alias("filing_key"))


FILING_KEYS_SQL = f"SELECT hit_id, period.start_date || cvr_number AS filing_key FROM {DISTINCT_HITS}"


def pick_xml_url(spark: SparkSession, root: str) -> DataFrame:
    """Address of each hit's first XML attachment."""
    return ing.publication_hits(_pubs(spark, root), ing.pick_xml_url("documents").alias("url"))


PICK_XML_URL_SQL = f"""
SELECT hit_id, list_filter(documents, lambda d: d.mime_type = 'application/xml')[1].url AS url FROM {DISTINCT_HITS}
"""


def filter_published_range(spark: SparkSession, root: str) -> DataFrame:
    """Hits published in 2015, one row per hit."""
    return ing.filter_published_range(_pubs(spark, root), lo=date(2015, 1, 1), hi=date(2016, 1, 1))


FILTER_PUBLISHED_RANGE_SQL = f"""
SELECT hit_id, {leading_day('published_at')} AS published_day, cvr_number FROM {DISTINCT_HITS}
WHERE {leading_day('published_at')} >= DATE '2015-01-01' AND {leading_day('published_at')} < DATE '2016-01-01'
"""


def day_slices(spark: SparkSession, root: str) -> DataFrame:
    """One-day request windows over the publication span."""
    return ing.day_slices(_pubs(spark, root))


DAY_SLICES_SQL = f"""
WITH s AS (SELECT min({leading_day('published_at')}) AS lo, max({leading_day('published_at')}) AS hi FROM publications)
SELECT CAST(d AS DATE) AS day, CAST(d + INTERVAL 1 DAY AS DATE) AS next_day
FROM s, generate_series(s.lo::TIMESTAMP, s.hi::TIMESTAMP, INTERVAL 1 DAY) AS g(d)
"""

_PAIRS = f"""(SELECT DISTINCT {leading_day('published_at')} AS published_day,
                     period.start_date || cvr_number AS filing_key
              FROM publications WHERE period.start_date || cvr_number IS NOT NULL)"""
_STORED = "(SELECT published_day, filing_key FROM filing_docs WHERE content IS NOT NULL)"


def new_filings(spark: SparkSession, root: str) -> DataFrame:
    """Announced (day, filing) pairs not yet stored under that day."""
    return ing.new_filings(_pubs(spark, root), _docs(spark, root))


NEW_FILINGS_SQL = f"""
SELECT p.* FROM {_PAIRS} p
WHERE NOT EXISTS (SELECT 1 FROM {_STORED} s WHERE s.published_day = p.published_day AND s.filing_key = p.filing_key)
"""


def acquire_filings(spark: SparkSession, root: str) -> DataFrame:
    """Download manifest: one url per announced pair not yet stored that day."""
    return ing.acquire_filings(_pubs(spark, root), _docs(spark, root))


ACQUIRE_FILINGS_SQL = f"""
WITH h AS (SELECT {leading_day('published_at')} AS published_day, period.start_date || cvr_number AS filing_key,
                  list_filter(documents, lambda d: d.mime_type = 'application/xml')[1].url AS url
           FROM publications WHERE period.start_date || cvr_number IS NOT NULL),
m AS (SELECT published_day, filing_key, min(url) AS url FROM h GROUP BY ALL)
SELECT m.* FROM m WHERE NOT EXISTS (SELECT 1 FROM {_STORED} s
  WHERE s.published_day = m.published_day AND s.filing_key = m.filing_key)
"""


def acquire_job(spark: SparkSession, publications: DataFrame, store_path: str,
                lo: date | None = None, hi: date | None = None, partitions: int | None = None) -> DataFrame:
    """Download the filings of [lo, hi) not yet stored and report counts per day.

    Every non-null url is fetched on the executors; each result, failed or
    not, is appended under its publication day with its status. A rerun over
    the same days finds the stored pairs and fetches nothing again.
    """
    from ledgerflow.sources.fetch import as_filing_docs, fetch_documents
    from ledgerflow.sources.files import write_filings
    from ledgerflow.streaming.ingest import FILING_DOCS_SCHEMA

    stored = read_stored(spark, store_path)
    if stored is None:
        stored = spark.createDataFrame([], FILING_DOCS_SCHEMA)
    manifest = ing.acquire_filings(publications, stored, lo, hi)
    fetched = as_filing_docs(fetch_documents(manifest.where(F.col("url").isNotNull()), partitions))
    write_filings(fetched, store_path, mode="append")
    return ing.daily_counts(publications, spark.read.parquet(store_path))


def daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per publication day: announced, pending, collected and failed filings."""
    return ing.daily_counts(_pubs(spark, root), _docs(spark, root))


DAILY_COUNTS_SQL = f"""
WITH p AS (SELECT x.published_day, count(*) AS announced,
                  count(*) FILTER (WHERE s.filing_key IS NULL) AS pending
           FROM {_PAIRS} x LEFT JOIN (SELECT DISTINCT * FROM {_STORED}) s
             ON s.published_day = x.published_day AND s.filing_key = x.filing_key GROUP BY 1),
d AS (SELECT published_day,
             count(*) FILTER (WHERE status = 200 AND content IS NOT NULL) AS collected,
             count(*) FILTER (WHERE NOT (status = 200 AND content IS NOT NULL) OR status IS NULL) AS failed
      FROM filing_docs GROUP BY 1)
SELECT coalesce(p.published_day, d.published_day) AS published_day,
       coalesce(announced, 0)::BIGINT AS announced, coalesce(pending, 0)::BIGINT AS pending,
       coalesce(collected, 0)::BIGINT AS collected, coalesce(failed, 0)::BIGINT AS failed
FROM p FULL OUTER JOIN d ON p.published_day = d.published_day
"""


def route_files(spark: SparkSession, root: str) -> DataFrame:
    """Kind of each converted output file: taxonomy list or facts."""
    return ing.route_files(read_table(spark, root, "output_files"))


ROUTE_FILES_SQL = f"""
SELECT path, CASE WHEN contains({base_name('path')}, 'taxlist') THEN 'taxonomy_list' ELSE 'facts' END AS kind
FROM output_files
"""


def fact_file_name(spark: SparkSession, root: str) -> DataFrame:
    """Fact file name derived from each listed filing path."""
    lists = read_table(spark, root, "taxonomy_lists")
    return lists.select("file").distinct().select("file", fn.fact_file_name("file").alias("csv_name"))


FACT_FILE_NAME_SQL = f"SELECT DISTINCT file, {sq.fact_file_name('file')} AS csv_name FROM taxonomy_lists"


def lookup_taxonomy(spark: SparkSession, root: str) -> DataFrame:
    """Each listed taxonomy version with its local folder and whether it is known."""
    return tax.lookup_taxonomy(read_table(spark, root, "taxonomy_lists"), read_table(spark, root, "taxonomy_catalogue"))


_LIST_ROWS = f"""(SELECT list_file, line, file, {clean_taxonomy('taxonomy')} AS taxonomy, {sq.fact_file_name('file')} AS key
                  FROM (SELECT DISTINCT ON (list_file, line) * FROM taxonomy_lists))"""

LOOKUP_TAXONOMY_SQL = f"""
SELECT l.list_file, l.line, l.file, l.taxonomy, c.folder, c.is_ifrs, c.taxonomy IS NOT NULL AS known
FROM {_LIST_ROWS} l LEFT JOIN taxonomy_catalogue c ON c.taxonomy = l.taxonomy
"""


def files_with_taxonomy(spark: SparkSession, root: str) -> DataFrame:
    """Fact files matched to the taxonomy-list rows that name them."""
    return tax.files_with_taxonomy(read_table(spark, root, "fact_rows"), read_table(spark, root, "taxonomy_lists"))


_FACT_FILES = f"(SELECT DISTINCT {base_name('file')} AS file FROM fact_rows)"

FILES_WITH_TAXONOMY_SQL = f"""
SELECT f.file, l.list_file, l.line, l.taxonomy FROM {_FACT_FILES} f JOIN {_LIST_ROWS} l ON l.key = f.file
"""


def taxonomy_counts(spark: SparkSession, root: str) -> DataFrame:
    """Matched fact-file and list rows per taxonomy version."""
    return tax.taxonomy_counts(files_with_taxonomy(spark, root))


TAXONOMY_COUNTS_SQL = f"SELECT taxonomy, count(*) AS joined_rows FROM ({FILES_WITH_TAXONOMY_SQL}) GROUP BY taxonomy"


def top_taxonomy(spark: SparkSession, root: str) -> DataFrame:
    """The most frequent taxonomy version among matched fact files."""
    return tax.top_taxonomy(taxonomy_counts(spark, root))


TOP_TAXONOMY_SQL = f"""
SELECT * FROM ({TAXONOMY_COUNTS_SQL}) WHERE taxonomy IS NOT NULL ORDER BY joined_rows DESC, taxonomy LIMIT 1
"""


def select_dominant_taxonomy(spark: SparkSession, root: str) -> DataFrame:
    """Fact files whose filing used the most frequent taxonomy version."""
    files, _ = tax.select_dominant_taxonomy(
        read_table(spark, root, "fact_rows"), read_table(spark, root, "taxonomy_lists")
    )
    return files


def dominant_taxonomy_job(spark: SparkSession, fact_rows: DataFrame, lists_root: str) -> tuple[DataFrame, DataFrame]:
    """Fact files of the most frequent taxonomy, reading only '*taxlist.csv*' list files.

    Returns the selected files and the joined rows per taxonomy version.
    """
    from ledgerflow.sources.files import read_taxonomy_lists

    return tax.select_dominant_taxonomy(fact_rows, read_taxonomy_lists(spark, lists_root))


SELECT_DOMINANT_TAXONOMY_SQL = f"""
WITH j AS (SELECT f.file, {clean_taxonomy('l.taxonomy')} AS taxonomy FROM {_FACT_FILES} f
           JOIN taxonomy_lists l ON {sq.fact_file_name('l.file')} = f.file),
t AS (SELECT taxonomy FROM j WHERE taxonomy IS NOT NULL GROUP BY taxonomy ORDER BY count(*) DESC, taxonomy LIMIT 1)
SELECT DISTINCT file, taxonomy FROM j WHERE taxonomy IN (SELECT taxonomy FROM t)
"""
