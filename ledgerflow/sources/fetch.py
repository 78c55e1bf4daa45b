"""Distributed download of a filing manifest.

The manifest is spread over tasks and each task fetches its urls with the
standard library. A failed or missing url becomes a row with a null content
and its status, never an exception, so one bad url does not stop the
batch. Fetching has no side effects: bytes come back as rows and the table
writer commits them, so a retried task cannot leave half-written files.
"""

from __future__ import annotations

import datetime as dt
import http.client
import urllib.error
import urllib.request

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FETCHED_SCHEMA = (
    "published_day date, filing_key string, url string, status int, "
    "fetched_at timestamp, content binary, error string"
)

_ARROW = pa.schema([
    ("published_day", pa.date32()),
    ("filing_key", pa.string()),
    ("url", pa.string()),
    ("status", pa.int32()),
    ("fetched_at", pa.timestamp("us", tz="UTC")),
    ("content", pa.binary()),
    ("error", pa.string()),
])


def fetch_one(url: str | None, timeout: float) -> tuple[int | None, bytes | None, str | None]:
    """Status, bytes and error of one url; what does not apply is None."""
    if url is None:
        return None, None, None
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            data = resp.read()
            status = getattr(resp, "status", None) or 200
            return int(status), data, None
    except urllib.error.HTTPError as e:
        return int(e.code), None, str(e)
    except (urllib.error.URLError, http.client.HTTPException, OSError, ValueError) as e:
        return None, None, f"{type(e).__name__}: {e}"


def _fetch_batches(timeout: float):
    def run(batches):
        for batch in batches:
            for r in batch.to_pylist():
                status, data, error = fetch_one(r["url"], timeout)
                # One row at a time, so that a task holds one document and not a whole batch.
                yield pa.RecordBatch.from_pylist([{
                    "published_day": r["published_day"],
                    "filing_key": r["filing_key"],
                    "url": r["url"],
                    "status": status,
                    "fetched_at": dt.datetime.now(dt.timezone.utc),
                    "content": data,
                    "error": error,
                }], schema=_ARROW)

    return run


def fetch_documents(manifest: DataFrame, partitions: int | None = None, timeout: float = 30.0) -> DataFrame:
    """Fetch every url of a (published_day, filing_key, url) manifest on the executors.

    ``partitions`` bounds how many fetches run at once.
    """
    m = manifest.select("published_day", "filing_key", "url")
    if partitions:
        m = m.repartition(partitions, "filing_key")
    return m.mapInArrow(_fetch_batches(timeout), FETCHED_SCHEMA)


def file_suffix(content: str = "content") -> Column:
    """'.gz' for gzipped bytes, else '.xml': the bytes tell, urls often don't."""
    gzipped = F.hex(F.substring(content, 1, 2)) == "1F8B"
    return F.when(gzipped, F.lit(".gz")).otherwise(F.lit(".xml"))


def fetch_outcomes(fetched: DataFrame) -> DataFrame:
    """Each fetched row with its outcome, 'fetched', 'failed' or 'no_url', and the suffix its file gets."""
    outcome = F.when(F.col("url").isNull(), "no_url").when(F.col("content").isNull(), "failed").otherwise("fetched")
    return fetched.select("published_day", "filing_key", outcome.alias("outcome"), F.when(
        F.col("content").isNotNull(), file_suffix()).alias("suffix"), "content", "error")


def as_filing_docs(fetched: DataFrame) -> DataFrame:
    """Fetched rows in the stored-filing layout, with a stable id and day path."""
    path = F.concat(F.lit("/filings/"), F.col("published_day").cast("string"), F.lit("/"), F.col("filing_key"), file_suffix())
    doc_id = F.xxhash64(F.col("published_day").cast("string"), F.col("filing_key"))
    return fetched.select(
        doc_id.alias("doc_id"), path.alias("path"), "published_day", "filing_key", "url", "status",
        "fetched_at", "content",
    )
