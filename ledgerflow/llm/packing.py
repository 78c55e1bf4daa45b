"""Pack tokenized documents into training sequences with little padding.

Each document is tokenized and closed by an end token, then cut into pieces of at
most one sequence. Packing works on the histogram of piece lengths, which stays
small however many documents there are: lengths are placed longest first, each
into the pack that is shortest so far, and packs of equal make-up are counted, not
listed. Should whole pieces leave too much padding, they are cut shorter first. The
packs found this way are then dealt out to the documents by their rank among
pieces of equal length.

Null and empty texts are documents of one end token. An empty table gives no pieces.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerflow.llm.words import Cache, slices
from ledgerflow.tables import materialize

SEQUENCE = 2048
END_TOKEN = 1
ENCODED_AT_ONCE = 10_000
TOKENIZER_FILE = "word_bpe_49k.json"

SLOT = "of_length long, first long, last long, skip long, part long, sequence long, position long"
PIECE = "doc_id long, start long, length long, doc_tokens long, ids binary, task long, place long"


# A stop or comma between a letter or digit and a blank is a token of its own. In lower case, İ ends in
# a combining mark, which is neither.
STOP = re.compile(r"(?<=[^\W_İ])([.,])(?=[ \n])")


class ChunkTokens(Cache):
    """Token ids, as little-endian 32-bit integers, of the parts between blanks."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self.tokenizer = tokenizer

    def of(self, text: str) -> bytes:
        """The ids of a text.

        The tokenizer drops white space and case, so parts can be encoded on their
        own, each spelling once; only its special tokens depend on case.
        """
        if "<|" not in text:
            text = text.encode().lower().decode()
        chunks = STOP.sub(r" \1", text).replace("\n", " ").split(" ")
        new = self.missing(chunks)
        for start in range(0, len(new), ENCODED_AT_ONCE):
            part = new[start:start + ENCODED_AT_ONCE]
            for chunk, encoded in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self[chunk] = np.array(encoded.ids, "<u4").tobytes()
        return b"".join(map(self.__getitem__, chunks))


_in_use: dict[str, ChunkTokens] = {}


def chunk_tokens(tokenizer: str) -> ChunkTokens:
    """One for all tasks of a worker process, so that later tasks know the words of earlier ones."""
    if tokenizer not in _in_use:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        _in_use.clear()
        _in_use[tokenizer] = ChunkTokens(Tokenizer.from_str(tokenizer))
    return _in_use[tokenizer]


def _cut(tokenizer: str, size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    end = np.array([END_TOKEN], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = chunk_tokens(tokenizer)
        task, places = TaskContext.get().partitionId(), Counter()
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = tokens.of(text or "") + end
                total = len(ids) // 4
                for start in range(0, total, size):
                    length = min(size, total - start)
                    rows.append((doc_id, start, length, total, ids[4 * start:4 * (start + length)], task, places[length]))
                    places[length] += 1
            names = ["doc_id", "start", "length", "doc_tokens", "ids", "task", "place"]
            types = [pa.int64()] * 4 + [pa.binary()] + [pa.int64()] * 2
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return cut


def tokenize_pieces(documents: DataFrame, tokenizer_path: str, size: int = SEQUENCE) -> DataFrame:
    """Pieces of every document with their ids; ``place`` numbers a task's pieces of one length."""
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()
    return documents.select("doc_id", "text").mapInArrow(_cut(tokenizer, size), PIECE)


def _place(parts: dict[int, list[tuple[int, int, int]]], size: int) -> tuple[list[tuple[int, ...]], int]:
    """Slots for parts, longest first and each into the shortest pack that has room; the number of packs."""
    packs: dict[int, list[list[int]]] = {}  # by tokens so far: [first sequence, how many alike]
    slots, sequences = [], 0
    for part in sorted(parts, reverse=True):
        for length, skip, left in parts[part]:
            first = 0
            while left:
                filled = min(packs, default=size)
                if filled + part > size:
                    count, start, filled = -(-left // (size // part)), sequences, 0  # the rest goes on top
                    sequences += count
                else:
                    alike = packs[filled][-1]
                    count, start = min(left, alike[1]), alike[0]
                    alike[0] += count
                    alike[1] -= count
                    if not alike[1]:
                        packs[filled].pop()
                    if not packs[filled]:
                        del packs[filled]
                slots.append((length, first, first + count, skip, part, start, filled))
                packs.setdefault(filled + part, []).append([start, count])
                first += count
                left -= count
    return slots, sequences


def pack_histogram(histogram: dict[int, int], size: int = SEQUENCE, max_padding: float = 0.005) -> list[tuple[int, ...]]:
    """Where the pieces of each length go, as rows of SLOT.

    Of the pieces of one ``length``, those ranked from ``first`` to before ``last``
    put ``part`` tokens, after their first ``skip``, at ``position`` of the
    sequences numbered from ``sequence`` on. Pieces stay whole unless that leaves
    more padding than one sequence and ``max_padding`` of all tokens; then they are
    cut at half a sequence, at a quarter, and so on.
    """
    tokens = sum(length * count for length, count in histogram.items())
    best: tuple[list[tuple[int, ...]], int] = [], 0
    cut = size
    while cut >= min(size, 32):
        parts: dict[int, list[tuple[int, int, int]]] = {}
        for length, count in histogram.items():
            for skip in range(0, length, cut):
                parts.setdefault(min(cut, length - skip), []).append((length, skip, count))
        placed = _place(parts, size)
        if not best[0] or placed[1] < best[1]:
            best = placed
        if best[1] * size - tokens <= max(size - 1, max_padding * tokens):
            break
        cut //= 2
    return best[0]


def pack_documents(documents: DataFrame, tokenizer_path: str, size: int = SEQUENCE) -> DataFrame:
    """Every piece with its ``ids``, its ``sequence_id`` and its ``offset`` there.

    A piece is ranked among those of its length by its task's share of them and
    its place in that share; only counts by task and length are gathered for that.
    """
    spark = documents.sparkSession
    pieces = materialize(tokenize_pieces(documents, tokenizer_path, size), "token-pieces")
    by_task = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("pieces"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    shares = materialize(by_task.select("task", "length", "pieces", F.coalesce(
        F.sum("pieces").over(before), F.lit(0)).alias("before")), "piece-shares")
    # At most one row for each length up to a sequence.
    histogram = {r["length"]: r["pieces"] for r in shares.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    slots = spark.createDataFrame(pack_histogram(histogram, size), SLOT)
    rank = F.col("before") + F.col("place")
    return pieces.join(shares.drop("pieces"), ["task", "length"]).withColumn("rank", rank).join(
        slots, (pieces["length"] == slots["of_length"]) & F.col("rank").between(F.col("first"), F.col("last") - 1)
    ).select(
        "doc_id", (F.col("start") + F.col("skip")).alias("start"), F.col("part").alias("length"), "doc_tokens",
        F.substring("ids", F.col("skip").cast("int") * 4 + 1, F.col("part").cast("int") * 4).alias("ids"),
        (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), F.col("position").alias("offset"),
    )


def pack_stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all stored documents; the ids themselves are given by their checksum."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    packed = pack_documents(documents, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
