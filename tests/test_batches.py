"""Jobs over stored filings unpack a few documents at a time, whatever the size of a batch."""

from __future__ import annotations

import gzip
import os
import tracemalloc

import pyarrow as pa
import pytest

from ledgerflow.operators import xbrl
from ledgerflow.sources import documents


def peak_bytes(job) -> int:
    """What Python holds at most while ``job`` works through one batch of 2,000 filings, 20 MB in all."""
    filing = gzip.compress(b"<a>" + b" " * 10_000 + b"</a>")
    batch = pa.RecordBatch.from_pydict({"doc_id": range(2_000), "path": ["/a.xml.gz"] * 2_000, "content": [filing + b"\0" * 10_000] * 2_000})
    tracemalloc.start()
    try:
        assert sum(out.num_rows for out in job(iter([batch]))) == 2_000
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_texts_are_unpacked_in_small_batches():
    assert peak_bytes(lambda batches: documents.decode_batches(batches, ("doc_id",), False)) < 5 << 20


def test_filings_are_parsed_in_small_batches():
    assert peak_bytes(xbrl._shred_batches) < 5 << 20
