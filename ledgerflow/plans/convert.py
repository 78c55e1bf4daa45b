"""Conversion jobs over the stored filings: shred, resolve, relink and report.

Each job takes a SparkSession and the folder holding the tables. Documents
are parsed once per job; resolution and cleaning are native expressions on
the parsed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import ingest as ing
from ledgerflow.operators import taxonomy as tax
from ledgerflow.operators import xbrl
from ledgerflow.plans.sql import output_name
from ledgerflow.sources import files as io
from ledgerflow.sources.documents import with_text
from ledgerflow.tables import materialize, read_stored, read_table, scratch_path


def _docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "filing_docs")


def _shredded(spark: SparkSession, root: str) -> DataFrame:
    return xbrl.shred_documents(_docs(spark, root).where(F.col("content").isNotNull()))


def _texts(docs: DataFrame) -> DataFrame:
    return with_text(docs.where(F.col("content").isNotNull()), "doc_id", "published_day", "path")


def extract_facts(spark: SparkSession, root: str) -> DataFrame:
    """One row per fact element of every readable stored filing."""
    return xbrl.extract_facts(_shredded(spark, root))


def extract_contexts(spark: SparkSession, root: str) -> DataFrame:
    """One row per context of every readable stored filing."""
    return xbrl.extract_contexts(_shredded(spark, root))


def extract_units(spark: SparkSession, root: str) -> DataFrame:
    """One row per unit of every readable stored filing, with its first measure."""
    return xbrl.extract_units(_shredded(spark, root))


def resolve_units(spark: SparkSession, root: str) -> DataFrame:
    """Each fact's unit id replaced by its filing's measure."""
    return xbrl.resolve_units(_shredded(spark, root))


def resolve_contexts(spark: SparkSession, root: str) -> DataFrame:
    """Each fact's context id replaced by its filing's company, period and dimensions."""
    return xbrl.resolve_contexts(_shredded(spark, root))


def filing_status(spark: SparkSession, root: str) -> DataFrame:
    """One outcome per stored filing: ok, unresolved, unreadable or not found."""
    return xbrl.filing_status(xbrl.shred_documents(_docs(spark, root)))


def unresolved_references(spark: SparkSession, root: str) -> DataFrame:
    """Facts whose unit or context id their own filing does not define, and which one."""
    return xbrl.unresolved_references(_shredded(spark, root))


def filing_outcomes_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per publication day, how many stored filings parsed ok, had unresolved references,
    were unreadable or missing, and how many facts they gave."""
    docs = _docs(spark, root)
    return xbrl.outcomes_by_day(xbrl.filing_status(xbrl.shred_documents(docs)), docs)


def record_filing_status(spark: SparkSession, filing_docs: DataFrame, status_path: str) -> DataFrame:
    """Append one outcome row per stored document, stamped with the run time, to a status table."""
    status = xbrl.filing_status(xbrl.shred_documents(filing_docs)).withColumn("recorded_at", F.current_timestamp())
    status.write.mode("append").parquet(status_path)
    return spark.read.parquet(status_path)


def convert_filings(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned fact rows of every stored document not yet converted."""
    pending = ing.pending_conversions(_docs(spark, root), read_table(spark, root, "output_files"))
    docs = _docs(spark, root).join(pending.select("doc_id"), "doc_id", "left_semi")
    return xbrl.converted_facts(xbrl.shred_documents(docs))


def convert_filings_job(spark: SparkSession, filing_docs: DataFrame, output_files: DataFrame,
                        facts_path: str, status_path: str, rebuild: bool = False) -> DataFrame:
    """Convert pending documents: append their facts and one status row per document.

    A full rebuild converts every stored document and overwrites the facts
    table; otherwise only documents without an output are converted and the
    rows are appended. A bad document becomes a status row and never stops
    the run. The parse is written once to the checkpoint folder so both sinks read one parse.
    """
    if rebuild:
        docs = filing_docs
    else:
        pending = ing.pending_conversions(filing_docs, output_files).select("doc_id")
        fetched = filing_docs.where(F.col("content").isNotNull()).join(pending, "doc_id", "left_semi")
        # A fetch that failed before the document was stored after all says nothing any more.
        missing = filing_docs.where(F.col("content").isNull()).join(fetched.select("doc_id"), "doc_id", "left_anti")
        recorded = read_stored(spark, status_path)
        if recorded is not None:
            # A document once missing is converted when it was fetched after all.
            fetched = fetched.join(recorded.where("outcome <> 'not_found'").select("doc_id"), "doc_id", "left_anti")
            missing = missing.join(recorded.select("doc_id"), "doc_id", "left_anti")
        docs = fetched.unionByName(missing)
    shredded = materialize(xbrl.shred_documents(docs), "parsed-filings")
    facts = xbrl.converted_facts(shredded)
    stored = None if rebuild else read_stored(spark, facts_path)
    if stored is not None:
        # A run that stopped before it wrote its status rows left its facts behind.
        facts = facts.join(stored.select("doc_id").distinct(), "doc_id", "left_anti")
    facts.write.mode("overwrite" if rebuild else "append").parquet(facts_path)
    status = xbrl.filing_status(shredded).withColumn("recorded_at", F.current_timestamp())
    status.write.mode("append").parquet(status_path)
    return status


def detect_taxonomy(spark: SparkSession, root: str) -> DataFrame:
    """Every taxonomy schema link of each stored filing with its version."""
    return tax.detect_taxonomy(_texts(_docs(spark, root)))


def rewrite_schema_refs(spark: SparkSession, root: str) -> DataFrame:
    """Stored filings with links to known taxonomy versions pointed at local copies."""
    return tax.rewrite_schema_refs(_texts(_docs(spark, root)), read_table(spark, root, "taxonomy_catalogue"))


def relink_taxonomy(spark: SparkSession, root: str) -> DataFrame:
    """First taxonomy link of each stored filing, its version and local target."""
    return tax.relink_taxonomy(_texts(_docs(spark, root)), read_table(spark, root, "taxonomy_catalogue"))


def relink_job(spark: SparkSession, filing_docs: DataFrame, catalogue: DataFrame,
               documents_path: str, lists_path: str, root: str = "") -> DataFrame:
    """Relink every stored document and write the per-day taxonomy lists.

    Writes each document, with its known link pointed at the local copy,
    under its publication day; writes 'path;version' lists per day; returns
    the documents whose version the catalogue does not know.
    """
    relinked = materialize(
        tax.relink_taxonomy(_texts(filing_docs), catalogue, root, keep_text=True, keep=("path",)), "relinked-filings"
    )
    relinked.select("doc_id", "path", "published_day", "text").write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("published_day").parquet(documents_path)
    io.write_taxonomy_list(relinked.where(F.col("version").isNotNull()), lists_path)
    return relinked.where(~F.col("known")).select("doc_id", "path", "href", "version")


def write_taxonomy_list(spark: SparkSession, root: str) -> DataFrame:
    """Round trip of the per-day 'path;version' lists of relinked documents."""
    docs = _docs(spark, root)
    links = tax.relink_taxonomy(_texts(docs), read_table(spark, root, "taxonomy_catalogue"), keep=("path",))
    path = scratch_path(spark, "taxonomy-lists")
    io.write_taxonomy_list(links.where(F.col("version").isNotNull()), path)
    return io.read_written_taxonomy_list(spark, path)


def write_filings(spark: SparkSession, root: str) -> DataFrame:
    """Round trip of the stored documents through a day-partitioned Parquet table."""
    docs = _docs(spark, root)
    path = scratch_path(spark, "filings")
    io.write_filings(docs, path)
    return io.read_written_filings(spark, path).select(*docs.columns)


def latest_filing(spark: SparkSession, root: str) -> DataFrame:
    """The newest stored version of every filing and how many versions exist."""
    return ing.latest_filing(_docs(spark, root))


LATEST_FILING_SQL = """
WITH v AS (SELECT * FROM filing_docs WHERE content IS NOT NULL),
r AS (SELECT filing_key, doc_id, published_day, count(*) OVER (PARTITION BY filing_key) AS versions,
             row_number() OVER (PARTITION BY filing_key ORDER BY published_day DESC, path DESC) AS rk FROM v)
SELECT filing_key, doc_id, published_day, versions FROM r WHERE rk = 1
"""


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Stored filings with the name their fact file will get."""
    return ing.list_files(_docs(spark, root))


LIST_FILES_SQL = f"""
SELECT published_day, path, {output_name('path')} AS output_name FROM filing_docs WHERE content IS NOT NULL
"""


def pending_conversions(spark: SparkSession, root: str) -> DataFrame:
    """Stored filings whose fact file does not exist yet."""
    return ing.pending_conversions(_docs(spark, root), read_table(spark, root, "output_files"))


PENDING_CONVERSIONS_SQL = f"""
WITH d AS (SELECT doc_id, path, published_day, {output_name('path')} AS output_name
           FROM filing_docs WHERE content IS NOT NULL)
SELECT * FROM d WHERE '/converted/' || CAST(published_day AS VARCHAR) || '/' || output_name
  NOT IN (SELECT path FROM output_files)
"""


def reconcile_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Label of each stored filing by the state of its converted output."""
    return ing.reconcile_outputs(_docs(spark, root), read_table(spark, root, "output_files"))


RECONCILE_OUTPUTS_SQL = f"""
WITH d AS (SELECT doc_id, {output_name('path')} AS output_name FROM filing_docs WHERE content IS NOT NULL)
SELECT doc_id, output_name,
  CASE WHEN '/converted/selected/' || output_name IN (SELECT path FROM output_files) THEN 'selected'
       WHEN output_name NOT IN (SELECT regexp_extract(path, '([^/]*)$', 1) FROM output_files
                                WHERE NOT starts_with(path, '/converted/selected/')) THEN 'missing'
       ELSE 'move' END AS label
FROM d
"""
