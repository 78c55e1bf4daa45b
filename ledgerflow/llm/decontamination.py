"""Find documents that contain benchmark items, also reworded ones.

Passages are compared by meaning first. Terms of the benchmark, weighted by how few
documents use them, span a space that a randomised singular value decomposition of
all passages of the corpus reduces to its main directions. Every window of every document is
projected there, and windows about as long as an item and close to it by cosine are
candidates. A candidate
counts when the longest common subsequence of words covers most of the item, or a
good half of it together with the item's whole last sentence, its answer.

Weights and decomposition take in all documents, and all windows of whole texts are
searched. Upper case A to Z and white
space don't matter. Null and empty texts and items match nothing. A repeated
document is searched for each of its rows; the result names it once per item.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.words import slices

SPARE = 16
ITEMS_AT_ONCE = 200
BLOCK, BLOCKS = 4, 12
# Windows have one of these lengths in blocks; each item is compared with the longest that fits into a copy.
LENGTHS = (1, 2, 4, 7, 10)
DIRECTIONS = 200
PASSAGE_BYTES = 256 << 10
TERMS_AT_ONCE = 256
MIN_COSINE = 0.3
MIN_OVERLAP, MIN_WITH_ANSWER = 0.7, 0.5
MAX_BENCHMARK_BYTES = 64 << 20

Batches = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


@dataclass
class Item:
    """A benchmark item: its words, and where each stands as bits of a number."""

    item_id: int
    words: list[bytes]
    answer: bytes

    def __post_init__(self) -> None:
        self.places: dict[bytes, int] = {}
        for i, word in enumerate(self.words):
            self.places[word] = self.places.get(word, 0) | 1 << i

    def common(self, words: list[bytes]) -> int:
        """The length of the longest common subsequence, all of a column of its table at once."""
        full = (1 << len(self.words)) - 1
        open_rows = full
        for word in words:
            hit = open_rows & self.places.get(word, 0)
            open_rows = ((open_rows + hit) | (open_rows - hit)) & full
        return len(self.words) - open_rows.bit_count()


def read_items(rows: list[tuple[int, str | None]]) -> list[Item]:
    """Items that have words; the last sentence or line is taken for the answer."""
    items = []
    for item_id, text in rows:
        lower = (text or "").encode().lower()
        parts = [part.split() for part in re.split(rb"(?<=[.!?])\s+|\n", lower) if part.split()]
        if parts:
            items.append(Item(item_id, lower.split(), b" ".join(parts[-1])))
    return items


def _term_counts(terms: dict[bytes, int]) -> Batches:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in slices(batches):
            for text in batch.column("text").to_pylist():
                total[[terms[w] for w in set((text or b"").lower().split()) if w in terms]] += 1
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["term", "documents"])
    return count


def window_vectors(texts: list[list[bytes]], terms: dict[bytes, int], table: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """The first block, the size in blocks and the vectors of all windows of that size, in portions.

    ``table`` has a row per term and a last row of zeros for other words. Texts start
    at whole blocks and are followed by empty ones, so no window mixes two texts.
    """
    blocks = first_blocks(texts)
    at = np.full(blocks[-1] * BLOCK, len(terms), np.int32)
    for start, words in zip(blocks, texts):
        at[start * BLOCK:start * BLOCK + len(words)] = [terms.get(w, -1) for w in words]
    at[at < 0] = len(terms)
    for start in range(0, blocks[-1] - BLOCKS + 1, 2048):
        part = at[start * BLOCK:(start + 2048 + BLOCKS - 1) * BLOCK]
        sums = table[part].reshape(-1, BLOCK, table.shape[1]).sum(axis=1)
        windows = 0
        for i in range(BLOCKS):
            windows = windows + sums[i:len(sums) - BLOCKS + 1 + i]
            if i + 1 in LENGTHS:
                yield start, i + 1, windows


def first_blocks(texts: list[list[bytes]]) -> np.ndarray:
    """The number of each text's first block, and the number of blocks in all."""
    return np.concatenate([[0], np.cumsum([-(-len(words) // BLOCK) + BLOCKS - 1 for words in texts], dtype=np.int64)])


def _products(terms: dict[bytes, int], table: np.ndarray) -> Batches:
    """The sum over all passages a of a (a ``table``), in parts of TERMS_AT_ONCE rows; ``table`` has a last row of zeros."""
    size, none = BLOCK * BLOCKS, len(terms)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((none, table.shape[1]))
        for batch in slices(batches, size=PASSAGE_BYTES):
            ids = []
            for text in batch.column("text").to_pylist():
                ids += [terms[w] for w in (text or b"").lower().split() if w in terms]
                ids += [none] * (-len(ids) % size)
            at = np.array(ids, np.int64).reshape(-1, size)
            passages = np.zeros((len(at), table.shape[1]), np.float32)
            for column in at.T:
                passages += table[column]
            order = np.argsort(at, axis=None, kind="stable")
            order = order[:np.searchsorted(at.ravel()[order], none)]
            if len(order):
                used, first = np.unique(at.ravel()[order], return_index=True)
                total[used] += np.add.reduceat(passages[order // size], first, axis=0)
        yield from _parts((i, total[i * TERMS_AT_ONCE:(i + 1) * TERMS_AT_ONCE]) for i in range(-(-none // TERMS_AT_ONCE)))
    return multiply


def _parts(parts: Iterable[tuple[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    for part, total in parts:
        yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([total.tobytes()], pa.binary())], names=["part", "total"])


def _add_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, total in zip(batch.column("part").to_pylist(), batch.column("total")):
            totals[part] = totals.get(part, 0) + np.frombuffer(total.as_buffer())
    yield from _parts(totals.items())


def fit_space(texts: DataFrame, terms: dict[bytes, int], weights: np.ndarray, rank: int) -> np.ndarray:
    """The main directions of all passages, by a randomised singular value decomposition in one pass.

    Returns one column per direction. The driver gathers one sum, which has a row for
    each term of the benchmark.
    """
    width = min(rank + SPARE, len(terms))
    start, _ = np.linalg.qr(np.random.default_rng(3).standard_normal((len(terms), width)))
    table = np.vstack([weights[:, None] * start, np.zeros(width)]).astype(np.float32)
    parts = texts.select("text").mapInArrow(_products(terms, table), PART).repartition("part").mapInArrow(_add_parts, PART).collect()
    sums = np.concatenate([np.frombuffer(row["total"]) for row in sorted(parts, key=lambda row: row["part"])]).reshape(-1, width)
    # With a little of the identity added, the small matrix can be inverted whatever the passages are.
    sums = weights[:, None] * sums
    sums += max(np.linalg.norm(sums), 1e-9) * 1e-6 * start
    values, inner = np.linalg.eigh((start.T @ sums + sums.T @ start) / 2)
    root = inner / np.sqrt(np.maximum(values, values.max() * 1e-9))
    return np.linalg.svd(sums @ root, full_matrices=False)[0][:, :rank]


def _search(items: list[Item], terms: dict[bytes, int], table: np.ndarray) -> Batches:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = BLOCK * BLOCKS
        parts = [(i, item.words[s:s + size]) for i, item in enumerate(items) for s in range(0, len(item.words), size)]
        own = np.array([table[[terms[w] for w in words]].sum(axis=0) for _, words in parts])
        # Scaled so that a copy reaches 1 also where the space holds little of the item.
        wanted = own[:, 1:] * (np.sqrt(own[:, :1]) / np.maximum((own[:, 1:] ** 2).sum(axis=1, keepdims=True), 1e-18))
        # A window that lies wholly inside a copy has no other word that counts.
        inside = np.maximum((np.array([len(words) for _, words in parts]) + 1) // BLOCK - 1, 1)
        longest = np.array(LENGTHS)[np.searchsorted(LENGTHS, inside, side="right") - 1]
        alike = {n: np.flatnonzero(longest == n) for n in LENGTHS}
        for batch in slices(batches):
            ids = batch.column("doc_id").to_pylist()
            texts = [(text or b"").lower().split() for text in batch.column("text").to_pylist()]
            firsts, found = first_blocks(texts), {}
            for first, length, vectors in window_vectors(texts, terms, table):
                if not len(alike[length]):
                    continue
                lengths = np.sqrt(np.maximum(vectors[:, 0], 1e-9))
                w, p = np.nonzero(vectors[:, 1:] @ wanted[alike[length]].T >= MIN_COSINE * lengths[:, None])
                d = np.searchsorted(firsts, first + w, side="right") - 1
                block = first + w - firsts[d]
                # What surrounds the first of several windows close to each other holds the copies around all of them.
                _, one = np.unique(np.stack([d, p, block // BLOCKS]), axis=1, return_index=True)
                for d, p, begin in zip(d[one].tolist(), p[one], (block[one] * BLOCK).tolist()):
                    item = items[parts[alike[length][p]][0]]
                    near = texts[d][max(0, begin - len(item.words)):begin + size + len(item.words)]
                    if sum(map(item.places.__contains__, near)) < MIN_WITH_ANSWER * len(item.words):
                        continue
                    overlap = item.common(near) / len(item.words)
                    if overlap >= MIN_WITH_ANSWER:
                        answered = b" " + item.answer + b" " in b" " + b" ".join(near) + b" "
                        if overlap >= MIN_OVERLAP or answered:
                            key = (ids[d], item.item_id)
                            found[key] = max(found.get(key, (0.0, False, 0)), (overlap, answered, begin))
            rows = [(*key, *value) for key, value in found.items()]
            yield pa.RecordBatch.from_pylist([dict(zip(FOUND.names, row)) for row in rows], schema=FOUND)
    return search


PART = "part long, total binary"
LEAK = "doc_id long, item_id long, overlap double, answered boolean, near_word long"
FOUND = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("overlap", pa.float64()),
                   ("answered", pa.bool_()), ("near_word", pa.int64())])


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each document and benchmark item it holds, once, with the share of the item's words in common.

    ``answered`` tells whether the item's last sentence is there word for word, and
    ``near_word`` about where. The benchmark is held in memory, up to MAX_BENCHMARK_BYTES.
    """
    spark = documents.sparkSession
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text; search it in parts of {MAX_BENCHMARK_BYTES}")
    items = read_items([(row["item_id"], row["text"]) for row in benchmark.select("item_id", "text").collect()])
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    found = spark.createDataFrame([], LEAK)
    for start in range(0, len(items), ITEMS_AT_ONCE):
        found = found.unionByName(_search_items(texts, items[start:start + ITEMS_AT_ONCE]))
    best = F.max(F.struct("overlap", "answered", "near_word")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def _search_items(texts: DataFrame, items: list[Item]) -> DataFrame:
    """Search all texts for items few enough to share a space of DIRECTIONS."""
    spark = texts.sparkSession
    terms = {word: i for i, word in enumerate(dict.fromkeys(word for item in items for word in item.words))}
    counts = texts.select("text").mapInArrow(_term_counts(terms), "term long, documents long")
    used = np.zeros(len(terms))
    for row in counts.groupBy("term").agg(F.sum("documents").alias("documents")).collect():
        used[row["term"]] = row["documents"]
    count = texts.count()
    weights = np.log((count + 1) / (used + 0.5)) ** 3
    weights /= max(weights.max(), 1e-9)
    own = spark.createDataFrame([(b" ".join(item.words),) for item in items], "text binary")
    space = fit_space(texts.select("text").unionByName(own), terms, weights, DIRECTIONS)
    # The first column adds up to a window's squared length before projection.
    table = np.column_stack([weights ** 2, weights[:, None] * space])
    table = np.vstack([table, np.zeros(table.shape[1])]).astype(np.float32)
    return texts.mapInArrow(_search(items, terms, table), LEAK)


def find_stored_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Search all stored documents for all stored benchmark items."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
