"""Group embeddings that point almost the same way.

Two vectors link when their cosine is at least 0.95, which for vectors of length one
means that they lie within a fixed radius of each other. Pivots divide the vectors into
cells, each vector in the cell of its nearest pivot. By the triangle inequality a vector
can only have partners in another cell if it lies within the radius of the border between
the two pivots, so exactly these are copied there, and every cell finds all links of its
own vectors alone. Vectors within half the radius of their pivot all link to each other
and need no comparison, which keeps a very large group of near copies cheap; they form
a cell of their own. Large cells are split into tiles. Where vectors spread evenly over
many dimensions, most lie near some border, and the join approaches comparing all pairs.

Null vectors, zero vectors and vectors with null or non-finite numbers link to nothing, nor
do vectors of different length. Repeated rows count as vectors of their own and link to
each other. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.graph import connected_components
from ledgerflow.tables import materialize

MIN_COSINE = 0.95
CELL_VECTORS = 8192
MOST_PIVOTS = 4096
SAMPLED_PER_PIVOT = 8
LEAST_SAMPLED = 2048
BLOCK = 1024

# Keeps rounding from losing a vector that lies exactly on a border.
SLACK = 1e-6


def unit_vectors(column: pa.ListArray) -> np.ndarray:
    """Vectors of equal length as rows of length one, in double precision."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def distances(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def choose_pivots(sample: np.ndarray, count: int, radius: float) -> np.ndarray:
    """Up to ``count`` pivots from a sample, centres of dense groups first, none within the radius of another."""
    centres = np.empty_like(sample)
    crowd = np.empty(len(sample), np.int64)
    for start in range(0, len(sample), BLOCK):
        near = distances(sample[start:start + BLOCK] @ sample.T) <= radius
        crowd[start:start + BLOCK] = near.sum(axis=1)
        centres[start:start + BLOCK] = near @ sample
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    free, chosen = np.ones(len(sample), bool), []
    for i in np.argsort(-crowd, kind="stable"):
        if free[i] and len(chosen) < count:
            chosen.append(i)
            free &= distances(centres @ centres[i]) > radius
    return centres[chosen]


def _pivots(vectors: DataFrame, radius: float) -> dict[int, np.ndarray]:
    """The pivots for each length of vector, from a sample whose size is bounded by the number of pivots."""
    sizes = {row["size"]: row["count"] for row in vectors.groupBy("size").count().orderBy(F.desc("count")).limit(64).collect()}
    wanted = {size: min(MOST_PIVOTS, -(-n // CELL_VECTORS)) for size, n in sizes.items()}
    rows = max(LEAST_SAMPLED, SAMPLED_PER_PIVOT * max(wanted.values(), default=0))
    share = min(1.0, rows / max(1, sum(sizes.values())))
    drawn = vectors.filter(F.pmod(F.xxhash64("row"), F.lit(1 << 30)) < int(share * (1 << 30))).select("size", "embedding").toArrow()
    found = {}
    for size in wanted:
        column = drawn.filter(pc.equal(drawn["size"], size))["embedding"].combine_chunks()
        if len(column):
            found[size] = choose_pivots(unit_vectors(column), wanted[size], radius)
    return found


def place(rows: np.ndarray, pivots: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row numbers, cells and whether the cell is the row's own, for all cells that rows belong to.

    Cell ``2 * i + 1`` is the core of pivot ``i``, cell ``2 * i`` holds its other vectors.
    """
    cosines = rows @ pivots.T
    away = distances(cosines)
    own, each = cosines.argmax(axis=1), np.arange(len(rows))
    core = away[each, own] <= radius / 2 - SLACK
    # How far each row lies behind the border between its own pivot and each other one.
    between = np.maximum(distances(pivots[own] @ pivots.T), SLACK)
    outer = (away ** 2 - away[each, own][:, None] ** 2) / (2 * between) <= radius + SLACK
    outer[each, own] = True
    inner = outer & (away <= 1.5 * radius + SLACK)
    # A row is no guest in its own cell.
    outer[each[~core], own[~core]] = False
    inner[each[core], own[core]] = False
    guests = [np.nonzero(outer), np.nonzero(inner)]
    return (np.concatenate([each, *(row for row, _ in guests)]),
            np.concatenate([2 * own + core, *(2 * pivot + kind for kind, (_, pivot) in enumerate(guests))]),
            np.arange(len(each) + sum(len(row) for row, _ in guests)) < len(each))


def _cells(vectors: DataFrame, pivots: dict[int, np.ndarray], radius: float) -> DataFrame:
    """Each vector once in its own cell, marked ``home``, and once as a guest in every cell where it may have partners."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size in pc.unique(batch.column("size")).to_pylist():
                same = batch.filter(pc.equal(batch.column("size"), size))
                for start in range(0, same.num_rows, BLOCK):
                    part = same.slice(start, BLOCK)
                    if size in pivots:
                        row, cell, home = place(unit_vectors(part.column("embedding")), pivots[size], radius)
                    else:
                        row, cell, home = np.arange(part.num_rows), np.full(part.num_rows, -2), np.ones(part.num_rows, bool)
                    placed = part.take(pa.array(row))
                    yield pa.RecordBatch.from_arrays(
                        [placed.column("size"), pa.array(cell, pa.int64()), pa.array(home), placed.column("row"), placed.column("embedding")],
                        names=["size", "cell", "home", "row", "embedding"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    return vectors.select("size", "row", "embedding").mapInArrow(
        assign, f"size int, cell long, home boolean, row long, embedding {kind}")


class Tile:
    """Counts the links of some vectors, and keeps enough links to connect all that links connect."""

    def __init__(self, blocks: list[pa.RecordBatch], alike: bool) -> None:
        self.rows = np.concatenate([block.column("row").to_numpy() for block in blocks])
        self.vectors = np.concatenate([unit_vectors(block.column("embedding")) for block in blocks])
        self.counts = np.zeros(len(self.rows), np.int64)
        self.group, self.labels, self.links = np.arange(len(self.rows)), len(self.rows), []
        if not alike:
            for start in range(0, len(self.rows), BLOCK):
                self._count(self.vectors[start:start + BLOCK], self.rows[start:start + BLOCK], slice(start, start + BLOCK))
            self.counts -= 1

    def meet(self, guests: pa.RecordBatch) -> None:
        self._count(unit_vectors(guests.column("embedding")), guests.column("row").to_numpy(), None)

    def _count(self, others: np.ndarray, rows: np.ndarray, part: slice | None) -> None:
        linked = self.vectors @ others.T >= MIN_COSINE
        self.counts += linked.sum(axis=1)
        if part is None:
            # Guests begin in groups of their own.
            group = np.concatenate([self.group, np.arange(self.labels, self.labels + len(rows))])
            self.labels += len(rows)
            part = slice(len(self.group), None)
        else:
            group = self.group
        while True:
            apart = linked & (group[:len(self.rows), None] != group[part])
            at = np.flatnonzero(apart.any(axis=1))
            if len(at) == 0:
                break
            for a, b in zip(at, apart[at].argmax(axis=1)):
                mine, other = group[a], group[part][b]
                if mine != other:
                    self.links.append((self.rows[a], rows[b]))
                    group[group == other] = mine
        self.group = group[:len(self.rows)]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def blocks() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            start = 0
            for key, run in groupby(zip(*(batch.column(c).to_pylist() for c in ("size", "cell", "tile", "home")))):
                end = start + len(list(run))
                for at in range(start, end, BLOCK):
                    yield key, batch.slice(at, min(BLOCK, end - at))
                start = end

    for (size, cell, _), members in groupby(blocks(), key=lambda block: block[0][:3]):
        own, tile = [], None
        for (*_, home), block in members:
            if home:
                own.append(block)
            else:
                tile = tile or Tile(own, cell % 2 == 1)
                tile.meet(block)
        tile = tile or Tile(own, cell % 2 == 1)
        n, links = len(tile.rows), np.array(tile.links, np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([
            pa.array([size] * (n + len(links)), pa.int32()), pa.array([cell] * (n + len(links)), pa.int64()),
            pa.array(np.concatenate([tile.rows, links[:, 0]])), pa.array([None] * n + links[:, 1].tolist(), pa.int64()),
            pa.array(tile.counts.tolist() + [None] * len(links), pa.int64())], names=["size", "cell", "a", "b", "n"])


def _tiles(placed: DataFrame, homes: DataFrame) -> DataFrame:
    """Split the vectors that live in a large cell over tiles; all others of the cell go to every tile."""
    count = F.ceil(F.col("members") / CELL_VECTORS).cast("int")
    own = F.pmod(F.hash("row"), count)
    # Core vectors need not meet each other.
    alone = F.col("home") & (F.col("cell") % 2 == 1)
    tiles = F.when(alone, F.array(own)).otherwise(F.sequence(F.lit(0), count - 1))
    return placed.join(homes, ["size", "cell"]).select("*", own.alias("own"), F.explode(tiles).alias("tile")).select(
        "size", "cell", "tile", (F.col("home") & (F.col("tile") == F.col("own"))).alias("home"), "row", "embedding")


def link_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the smallest id that links reach, and the row with that id is kept.
    """
    radius = float(np.sqrt(2 - 2 * MIN_COSINE))
    rows = materialize(embeddings.select("vec_id", "embedding", F.monotonically_increasing_id().alias("row")), "vectors")
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    vectors = rows.filter(usable).withColumn("size", F.size("embedding"))
    placed = _cells(vectors, _pivots(vectors, radius), radius)
    homes = materialize(placed.filter("home").groupBy("size", "cell").agg(
        F.count(F.lit(1)).alias("members"), F.min("row").alias("least")), "cells")
    order = ["size", "cell", "tile"]
    found = materialize(_tiles(placed, homes).repartition(*order).sortWithinPartitions(*order, F.desc("home")).mapInArrow(
        _compare, "size int, cell long, a long, b long, n long"), "vector-links")
    core = F.col("cell") % 2 == 1
    counted = found.filter("b IS NULL").join(homes, ["size", "cell"]).select(
        F.col("a").alias("row"), (F.col("n") + F.when(core, F.col("members") - 1).otherwise(0)).alias("n_links"),
        F.when(core, F.col("least")).alias("least"))
    links = found.filter("b IS NOT NULL").select("a", "b").unionByName(
        counted.filter("least IS NOT NULL").select(F.col("row").alias("a"), F.col("least").alias("b")))
    grouped = rows.select("row", "vec_id").join(connected_components(links).withColumnRenamed("node", "row"), "row")
    names = grouped.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    named = grouped.join(names, "component").select("row", "component_id")
    return rows.select("row", "vec_id").join(counted.select("row", "n_links"), "row", "left").join(named, "row", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def link_stored_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Group all stored embeddings by near-duplicate links."""
    return link_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
