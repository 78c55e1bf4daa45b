"""Structured Streaming jobs: incremental ingest and publication counts.

Both run from file sources with a checkpoint, so a restart resumes exactly
where the last committed micro-batch ended. ``trigger(availableNow=True)``
turns a scheduled rerun into "process whatever arrived since last time".
Micro-batch sinks write one folder per batch id, overwriting it, so a
replayed batch replaces its own output instead of duplicating it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import day_from_text
from ledgerflow.operators import xbrl
from ledgerflow.tables import materialize, remove_scratch, scratch_path

FILING_DOCS_SCHEMA = (
    "doc_id bigint, path string, published_day date, filing_key string, url string, "
    "status int, fetched_at timestamp, content binary"
)

PUBLICATIONS_SCHEMA = (
    "hit_id bigint, cvr_number string, published_at string, "
    "period struct<start_date:string,end_date:string>, "
    "documents array<struct<mime_type:string,url:string>>, indexed_at timestamp"
)


def publication_day_counts(hits: DataFrame) -> DataFrame:
    """Distinct hits per publication day, for a streaming or a batch frame.

    Deduplication keeps every hit id it has seen in the state store, keyed
    and partitioned by hit id, so a hit indexed however late still counts
    exactly once and no watermark drops anything.
    """
    days = hits.select("hit_id", day_from_text("published_at").alias("published_day")).where(
        F.col("published_day").isNotNull()
    )
    return days.dropDuplicates(["hit_id"]).groupBy("published_day").agg(F.count(F.lit(1)).alias("hits"))


def run_publication_day_counts(spark: SparkSession, source: str, output: str, checkpoint: str,
                               files_per_trigger: int | None = None) -> DataFrame:
    """Stream the hit files below ``source`` into per-day counts at ``output``.

    Complete mode rewrites the whole (one row per day) result each batch, so
    the output always equals the state, also after a restart.
    """
    reader = spark.readStream.schema(PUBLICATIONS_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    counts = publication_day_counts(reader.parquet(source))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    query = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(output)


def run_incremental_ingest(spark: SparkSession, source: str, facts_path: str, status_path: str,
                           checkpoint: str, files_per_trigger: int | None = None) -> None:
    """Shred every newly arrived stored document once and append its facts and status.

    Every version of a filing is appended; ``current_facts`` picks the
    newest on read. Each micro-batch parses its documents once (written to
    the shared checkpoint folder) and feeds both sinks from that parse.
    """
    reader = spark.readStream.schema(FILING_DOCS_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    docs = reader.parquet(source)

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed_at = scratch_path(spark, f"ingest-batch-{batch_id}")
        shredded = materialize(xbrl.shred_documents(batch), "", parsed_at)
        meta = batch.select("doc_id", "filing_key", "published_day", "path")
        facts = xbrl.converted_facts(shredded).join(meta, "doc_id")
        facts.write.mode("overwrite").parquet(f"{facts_path}/batch={batch_id}")
        status = xbrl.filing_status(shredded).join(meta, "doc_id")
        status.write.mode("overwrite").parquet(f"{status_path}/batch={batch_id}")
        # Both sinks are committed; the parse of this batch was made by this run alone.
        remove_scratch(spark, parsed_at)

    query = (
        docs.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_facts(facts: DataFrame, status: DataFrame) -> DataFrame:
    """Facts of the current version of every filing: latest day, ties to the greatest path.

    Versions come from the status rows, one per stored document, so a newest
    version that could not be read still supersedes the older ones. They are
    reduced with one partially aggregated max per filing key, then the facts
    are semi-joined on the winning document.
    """
    newest = (
        status.where(F.col("outcome") != "not_found")
        .groupBy("filing_key")
        .agg(F.max(F.struct("published_day", "path", "doc_id")).alias("v"))
        .select(F.col("v.doc_id").alias("doc_id"))
    )
    return facts.join(newest, "doc_id", "left_semi")
