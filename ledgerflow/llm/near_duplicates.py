"""Group documents that share most of their five-word shingles.

Two documents link when the Jaccard similarity of their shingle sets is at least
0.75. Equal sets are reduced to one. The others meet where any of 40 keys agree,
each made of three minhashes; a linked pair misses all of them with a chance under
one in a billion. Documents that meet, directly or through others, form a block, and
only blocks are compared, in tiles of similar sizes. In a tile, each set is a bitmap
of hashed shingles. Counting bits that one bitmap has and the other lacks bounds the
overlap from above; pairs that stay above the threshold have their sorted shingles
intersected exactly. Pairs already joined through others need no test, so a
large group of copies costs few intersections and its links stay few.

Null and empty texts have no shingles and link to nothing; a text of fewer than five
words is one shingle. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.graph import connected_components
from ledgerflow.llm.words import WordCodes, mix, shingle_codes, slices
from ledgerflow.tables import materialize

WIDTH = 5
PERCENT = 75
KEYS, HASHES_PER_KEY = 40, 3
TILE_SHINGLES = 3_000_000

_random = np.random.default_rng(7)
FACTORS = _random.integers(0, 1 << 31, KEYS * HASHES_PER_KEY, np.uint32) * np.uint32(2) + np.uint32(1)
TERMS = _random.integers(0, 1 << 32, KEYS * HASHES_PER_KEY, np.uint32)


def shingle_set(text: bytes, codes: WordCodes) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit codes."""
    return np.unique(shingle_codes(codes.of(text.lower().split()), WIDTH))


def meeting_keys(shingles: np.ndarray) -> np.ndarray:
    """The keys under which a set meets similar ones."""
    least = np.full(len(FACTORS), 0xFFFFFFFF, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(short), 2048):
        np.minimum(least, (short[start:start + 2048, None] * FACTORS + TERMS).min(axis=0), out=least)
    key = np.arange(KEYS, dtype=np.uint64)
    for column in least.reshape(KEYS, HASHES_PER_KEY).T:
        key = mix(key ^ column) + np.uint64(1)
    return key.view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codes = WordCodes()
    for batch in slices(batches):
        sets = [shingle_set(text or b"", codes) for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(map(len, sets), pa.int64()),
            pa.array([hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
            pa.array([meeting_keys(s) if len(s) else None for s in sets], pa.list_(pa.int64()))],
            names=["doc_id", "n_shingles", "digest", "keys"])


def linked(sets: list[np.ndarray], sides: list[int]) -> list[tuple[int, int]]:
    """Enough links between sets, sorted by size, to connect all that links connect.

    Where sets come from two sides, only pairs across them are tested.
    """
    sizes, side = np.array(list(map(len, sets))), np.array(sides)
    bits = 64 << max(0, int(sizes.max() - 1).bit_length() - 6)
    maps = np.zeros((len(sets), bits // 8), np.uint8)
    for row, shingles in zip(maps, sets):
        at = (shingles % np.uint64(bits)).astype(np.int64)
        row[:] = np.packbits(np.bincount(at, minlength=bits) > 0)
    maps = maps.view(np.uint64)
    group, links, across = np.arange(len(sets)), [], side.min() != side.max()
    for i in range(1, len(sets)):
        first = int(np.searchsorted(sizes, -(-PERCENT * sizes[i] // 100)))
        others = np.arange(first, i)
        others = others[(group[others] != group[i]) & ((side[others] != side[i]) | (not across))]
        need = -(-PERCENT * (sizes[others] + sizes[i]) // (100 + PERCENT))
        most = sizes[i] - np.bitwise_count(maps[i] & ~maps[others]).sum(axis=1, dtype=np.int64)
        others, need, most = (x[most >= need] for x in (others, need, most))
        most = np.minimum(most, sizes[others] - np.bitwise_count(maps[others] & ~maps[i]).sum(axis=1, dtype=np.int64))
        for k in np.argsort(-most, kind="stable"):
            j = others[k]
            if most[k] >= need[k] and group[j] != group[i] and (
                    len(np.intersect1d(sets[i], sets[j], assume_unique=True)) >= need[k]):
                links.append((i, int(j)))
                group[group == group[j]] = group[i]
    return links


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codes = WordCodes()
    rows = (row for batch in slices(batches) for row in zip(*(batch.column(c).to_pylist() for c in (
        "block", "low", "high", "doc_id", "tile", "text"))))
    for _, tile in groupby(rows, key=lambda row: row[:3]):
        members = [(doc_id, side, shingle_set(text, codes)) for *_, doc_id, side, text in tile]
        pairs = linked([m[2] for m in members], [m[1] for m in members])
        yield pa.RecordBatch.from_arrays([pa.array([members[p[i]][0] for p in pairs], pa.int64()) for i in (0, 1)], names=["a", "b"])


def _tile_pairs(blocks: DataFrame) -> DataFrame:
    """Cut every block into tiles by size and name the pairs of tiles that can hold links."""
    so_far = Window.partitionBy("block").orderBy("n_shingles", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = materialize(blocks.withColumn("tile", F.floor(F.sum("n_shingles").over(so_far) / TILE_SHINGLES)), "tiles")
    tiles = placed.groupBy("block", "tile").agg(F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"))
    low, high = tiles.alias("l"), tiles.alias("h")
    pairs = low.join(high, F.expr(f"l.block = h.block AND l.tile <= h.tile AND {PERCENT} * h.least <= 100 * l.most")).select(
        "l.block", F.col("l.tile").alias("low"), F.col("h.tile").alias("high"),
        F.explode(F.array_distinct(F.array("l.tile", "h.tile"))).alias("tile"))
    return placed.join(pairs, ["block", "tile"])


def group_documents(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links reach, for every document."""
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    signed = materialize(texts.mapInArrow(_sign, "doc_id long, n_shingles long, digest binary, keys array<long>"), "shingle-sets")
    sets = materialize(signed.filter("digest IS NOT NULL").groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys")), "distinct-sets")
    keys = sets.select("first_id", F.explode("keys").alias("key"))
    meeting = keys.groupBy("key").agg(F.min("first_id").alias("b"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    met = connected_components(keys.join(meeting, "key").select(F.col("first_id").alias("a"), "b"))
    blocks = met.join(sets, met["node"] == sets["first_id"]).select(
        F.col("component").alias("block"), F.col("node").alias("doc_id"), "n_shingles")
    tiles = _tile_pairs(blocks).join(texts, "doc_id")
    order = ["block", "low", "high"]
    links = tiles.select(*order, "doc_id", "tile", "n_shingles", "text").repartition(*order).sortWithinPartitions(
        *order, "n_shingles", "doc_id").select(*order, "doc_id", "tile", "text").mapInArrow(_compare, "a long, b long")
    found = connected_components(links)
    named = sets.join(found, sets["first_id"] == found["node"], "left").select(
        "digest", F.coalesce("component", "first_id").alias("component_id"))
    return signed.join(named, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def group_stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group all stored documents by near-duplicate links."""
    return group_documents(spark.read.parquet(f"{folder}/documents.parquet"))
