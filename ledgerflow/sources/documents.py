"""Bytes of stored filings to text: gunzip and UTF-8 decoding on executors.

Spark has no gzip function for binary columns, so this runs over Arrow
batches, a few documents at a time; everything around it stays native.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

GZIP_MAGIC = b"\x1f\x8b"
DOCUMENTS_AT_ONCE = 64


def gunzip_prefix(data: bytes) -> bytes:
    """Gunzip as much of the stream as can be read; a truncated file keeps its prefix."""
    out = []
    while data:
        d = zlib.decompressobj(16 + zlib.MAX_WBITS)
        try:
            out.append(d.decompress(data))
        except zlib.error:
            break
        data = d.unused_data
        if not d.eof:
            break
    return b"".join(out)


def _text(path: str | None, content: bytes | None, by_magic: bool) -> str | None:
    if content is None:
        return None
    data = bytes(content)
    zipped = data[:2] == GZIP_MAGIC if by_magic else bool(path) and path.endswith(".gz")
    if zipped:
        data = gunzip_prefix(data)
    return data.decode("utf-8", errors="replace")


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = DOCUMENTS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that only a few documents are unpacked at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def decode_batches(batches: Iterator[pa.RecordBatch], keep: tuple[str, ...], by_magic: bool) -> Iterator[pa.RecordBatch]:
    """The columns ``keep`` and the text of each file."""
    for batch in small_batches(batches):
        files = zip(batch.column("path").to_pylist(), batch.column("content").to_pylist())
        texts = pa.array([_text(path, content, by_magic) for path, content in files], pa.string())
        yield pa.RecordBatch.from_arrays([*map(batch.column, keep), texts], names=[*keep, "text"])


def with_text(docs: DataFrame, *keep: str, detect: str = "extension") -> DataFrame:
    """The columns ``keep`` and the UTF-8 ``text`` of stored files, gunzipped when their path ends in '.gz'.

    ``docs`` has path and content. ``detect='magic'`` gunzips by the gzip signature instead of
    the name. Undecodable bytes become U+FFFD, so a damaged file still yields text.
    """
    columns = dict.fromkeys([*keep, "path", "content"])
    schema = docs.select(*keep).schema.add("text", "string")
    return docs.select(*columns).mapInArrow(lambda batches: decode_batches(batches, keep, detect == "magic"), schema)
