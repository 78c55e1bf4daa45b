"""Acquisition bookkeeping: publication hits, stored filings and converted outputs.

Every decision the downloader and converter make by testing whether a file
exists becomes an anti- or semi-join between tables, so a rerun over the
same days does nothing twice and a republished filing is resolved by a
total order instead of folder-walk order.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions import base_name, day_from_path, day_from_text, output_name
from ledgerflow.tables import materialize

XML_MIME = "application/xml"


def publication_hits(publications: DataFrame, *cols) -> DataFrame:
    """One row per hit, projected to hit_id and ``cols`` (default: all columns).

    Rows sharing a hit_id are copies from a day fetched twice, so a distinct
    over the projection deduplicates them as a hash aggregate.
    """
    if not cols:
        return publications.distinct()
    return publications.select("hit_id", *cols).distinct()


def pick_xml_url(documents) -> "F.Column":
    """Url of the first attachment whose mime type is exactly application/xml, else null."""
    docs = F.col(documents) if isinstance(documents, str) else documents
    first_xml = F.get(F.filter(docs, lambda d: d["mime_type"] == XML_MIME), 0)
    return first_xml["url"]


def filing_key(publications_period_start, cvr_number) -> "F.Column":
    """Period start directly followed by the company number, both as written."""
    return F.concat(publications_period_start, cvr_number)


def with_hit_fields(publications: DataFrame) -> DataFrame:
    """Hits with their publication day, filing key and XML url."""
    return publications.select(
        "hit_id",
        "cvr_number",
        day_from_text("published_at").alias("published_day"),
        filing_key(F.col("period.start_date"), F.col("cvr_number")).alias("filing_key"),
        pick_xml_url("documents").alias("url"),
    )


def filter_published_range(
    publications: DataFrame, lo: date | None = None, hi: date | None = None, size: int | None = None
) -> DataFrame:
    """Distinct hits with lo <= published_day < hi; optionally the first ``size`` by day and id."""
    hits = publication_hits(publications, day_from_text("published_at").alias("published_day"), "cvr_number")
    if lo is not None:
        hits = hits.where(F.col("published_day") >= F.lit(lo))
    if hi is not None:
        hits = hits.where(F.col("published_day") < F.lit(hi))
    if size is not None:
        hits = hits.orderBy("published_day", "hit_id").limit(size)
    return hits


def day_slices(publications: DataFrame) -> DataFrame:
    """One (day, next_day) request window per day from the first to the last publication day."""
    days = publications.select(day_from_text("published_at").alias("d"))
    span = days.agg(F.min("d").alias("start"), F.date_add(F.max("d"), 1).alias("end"))
    return span.where(F.col("start") < F.col("end")).select(
        F.explode(F.sequence("start", F.date_sub("end", 1))).alias("day")
    ).select("day", F.date_add("day", 1).alias("next_day"))


def stored_pairs(filing_docs: DataFrame) -> DataFrame:
    """(published_day, filing_key) pairs that are stored with content."""
    return filing_docs.where(F.col("content").isNotNull()).select("published_day", "filing_key")


def announced_pairs(publications: DataFrame) -> DataFrame:
    hits = with_hit_fields(publications).where(F.col("filing_key").isNotNull())
    return hits.select("published_day", "filing_key", "url")


def new_filings(publications: DataFrame, filing_docs: DataFrame) -> DataFrame:
    """Announced (day, filing) pairs not yet stored under that same day."""
    pairs = announced_pairs(publications).select("published_day", "filing_key").distinct()
    return pairs.join(stored_pairs(filing_docs), ["published_day", "filing_key"], "left_anti")


def acquire_filings(
    publications: DataFrame, filing_docs: DataFrame, lo: date | None = None, hi: date | None = None
) -> DataFrame:
    """The download manifest for a day range: one url per pair not yet stored that day.

    Hits of one pair that disagree give the smallest non-null url; pairs
    without any url stay so the manifest reports them.
    """
    hits = announced_pairs(publications)
    if lo is not None:
        hits = hits.where(F.col("published_day") >= F.lit(lo))
    if hi is not None:
        hits = hits.where(F.col("published_day") < F.lit(hi))
    manifest = hits.groupBy("published_day", "filing_key").agg(F.min("url").alias("url"))
    return manifest.join(stored_pairs(filing_docs), ["published_day", "filing_key"], "left_anti")


def daily_counts(publications: DataFrame, filing_docs: DataFrame) -> DataFrame:
    """Per publication day: pairs announced, still pending, fetched and failed."""
    announced = announced_pairs(publications).select("published_day", "filing_key").distinct()
    stored = stored_pairs(filing_docs).distinct().withColumn("stored", F.lit(True))
    flagged = announced.join(stored, ["published_day", "filing_key"], "left")
    per_day_pubs = flagged.groupBy("published_day").agg(
        F.count(F.lit(1)).alias("announced"),
        F.count_if(F.col("stored").isNull()).alias("pending"),
    )
    ok = (F.col("status") == 200) & F.col("content").isNotNull()
    per_day_docs = filing_docs.groupBy("published_day").agg(
        F.count_if(ok).alias("collected"),
        F.count_if(~F.coalesce(ok, F.lit(False))).alias("failed"),
    )
    joined = per_day_pubs.join(per_day_docs, "published_day", "full")
    return joined.select(
        "published_day",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("announced", "pending", "collected", "failed")],
    )


def stored_versions(filing_docs: DataFrame) -> DataFrame:
    return filing_docs.where(F.col("content").isNotNull())


def latest_filing(filing_docs: DataFrame) -> DataFrame:
    """The current stored version of each filing: latest day, ties to the greatest path.

    Versions that share day and path go to the greatest doc_id, so the
    choice is a total order and never depends on row order. A max over (day, path, doc_id) structs is one partially aggregated
    group-by, so no window has to sort every version of a filing.
    """
    newest = F.max(F.struct("published_day", "path", "doc_id")).alias("newest")
    return (
        stored_versions(filing_docs)
        .groupBy("filing_key")
        .agg(newest, F.count(F.lit(1)).alias("versions"))
        .select("filing_key", "newest.doc_id", "newest.published_day", "versions")
    )


def current_versions(filing_docs: DataFrame) -> DataFrame:
    """Stored documents that are the current version of their filing."""
    latest = latest_filing(filing_docs).select("doc_id")
    return stored_versions(filing_docs).join(latest, "doc_id", "left_semi")


def list_files(filing_docs: DataFrame) -> DataFrame:
    """Stored filings to convert, with the name their fact file will get."""
    return stored_versions(filing_docs).select(
        "published_day", "path", output_name("path").alias("output_name")
    )


def pending_conversions(filing_docs: DataFrame, output_files: DataFrame, key: str = "filing_id") -> DataFrame:
    """Stored documents whose fact file does not exist yet.

    ``key='filing_id'`` checks the exact output path of that day;
    ``key='filing_key'`` lets an output of the same name in any folder count,
    so one output blocks every version of a filing.
    """
    docs = stored_versions(filing_docs).select(
        "doc_id", "path", "published_day", output_name("path").alias("output_name")
    )
    if key == "filing_id":
        target = F.concat(F.lit("/converted/"), F.col("published_day").cast("string"), F.lit("/"), F.col("output_name"))
        done = output_files.select(F.col("path").alias("target"))
        return docs.withColumn("target", target).join(done, "target", "left_anti").drop("target")
    if key == "filing_key":
        done = output_files.select(base_name("path").alias("output_name")).distinct()
        return docs.join(done, "output_name", "left_anti")
    raise ValueError(f"unknown key {key!r}")


SELECTED_FOLDER = "/converted/selected/"


def reconcile_outputs(filing_docs: DataFrame, output_files: DataFrame) -> DataFrame:
    """Label each source document: selected, missing or move. Nothing is moved."""
    docs = stored_versions(filing_docs).select("doc_id", output_name("path").alias("output_name"))
    in_selected = F.col("path").startswith(SELECTED_FOLDER)
    selected = (
        output_files.where(in_selected)
        .select(F.substring(F.col("path"), len(SELECTED_FOLDER) + 1, 1 << 30).alias("output_name"))
        .distinct()
        .withColumn("is_selected", F.lit(True))
    )
    elsewhere = (
        output_files.where(~in_selected)
        .select(base_name("path").alias("output_name"))
        .distinct()
        .withColumn("exists", F.lit(True))
    )
    labelled = docs.join(selected, "output_name", "left").join(elsewhere, "output_name", "left")
    label = (
        F.when(F.col("is_selected"), F.lit("selected"))
        .when(F.col("exists").isNull(), F.lit("missing"))
        .otherwise(F.lit("move"))
    )
    return labelled.select("doc_id", "output_name", label.alias("label"))


def route_files(output_files: DataFrame) -> DataFrame:
    """Kind of each output file: taxonomy_list when its name contains 'taxlist', else facts."""
    kind = F.when(base_name("path").contains("taxlist"), F.lit("taxonomy_list")).otherwise(F.lit("facts"))
    return output_files.select("path", kind.alias("kind"))


def fact_file_day(file) -> "F.Column":
    """The day folder of a converted fact file, '/converted/<day>/...'."""
    return day_from_path(file)


def fact_file_key(file) -> "F.Column":
    """The filing key of a converted fact file: its base name without '.xml.csv'."""
    return F.regexp_replace(base_name(file), "\\.xml\\.csv$", "")


def current_fact_files(fact_rows: DataFrame) -> DataFrame:
    """The current file of each filing key: latest day folder, ties to the greatest path."""
    files = fact_rows.select("file").distinct().select(
        "file", fact_file_day(F.col("file")).alias("day"), fact_file_key(F.col("file")).alias("filing_key")
    )
    return files.groupBy("filing_key").agg(F.max(F.struct("day", "file")).alias("newest")).select(
        "filing_key", F.col("newest.file").alias("file")
    )


def upsert_current_facts(fact_rows: DataFrame) -> DataFrame:
    """Rows of the current version of every filing only, one per (file, line)."""
    # Joined first, the rows of a file already lie together when copies are dropped, and are shuffled only once.
    return fact_rows.join(current_fact_files(fact_rows), "file").select(
        "filing_key", "file", "line", "name", "context_ref", "unit_ref", "start", "end_instant", "value"
    ).distinct()


def merge_batch(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a day's batch of fact rows into the stored current table by filing key.

    For every filing key, the file with the latest (day, path) survives with all
    its rows, and a file that comes again replaces its earlier copy. So merging a
    batch again, or an older batch that arrives late, changes nothing. ``change`` is
    'new' or 'replaced' for rows of the batch and 'kept' for stored ones. The list of arriving
    files is written first, so that Spark knows how short it is and doesn't shuffle the stored rows.
    """
    def version(file: str) -> "F.Column":
        return F.struct(fact_file_day(F.col(file)).alias("day"), F.col(file).alias("file"))

    held = stored.select("filing_key", F.col("file").alias("held")).distinct()
    arriving = current_fact_files(batch).join(held, "filing_key", "left").where(
        F.col("held").isNull() | (version("file") >= version("held"))
    ).select("filing_key", "file", F.when(F.col("held").isNull(), "new").otherwise("replaced").alias("change"))
    arriving = materialize(arriving, "arriving-files")
    fields = [c for c in stored.columns if c not in ("filing_key", "change")]
    incoming = batch.select(*fields).distinct().join(arriving, "file").select("filing_key", *fields, "change")
    kept = stored.join(arriving.select("filing_key"), "filing_key", "left_anti")
    return kept.select("filing_key", *fields, F.lit("kept").alias("change")).unionByName(incoming)


def latest_update_day(fact_rows: DataFrame) -> DataFrame:
    """One row: the latest ``day`` that brought a new version of a filing, else the latest day."""
    files = fact_rows.select(fact_file_key(F.col("file")).alias("filing_key"), fact_file_day(F.col("file")).alias("day"))
    spans = files.groupBy("filing_key").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    return spans.agg(F.coalesce(F.max(F.when(F.col("last") > F.col("first"), F.col("last"))), F.max("last")).alias("day"))


def union_batches(batches: list[DataFrame]) -> DataFrame:
    """Concatenate batches by column name, keeping every row, repeats included."""
    if not batches:
        raise ValueError("no batches")
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b, allowMissingColumns=True)
    return out
