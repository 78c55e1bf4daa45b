"""The nearest other vectors of every vector, by cosine.

Vectors are divided into cells around pivots, each vector in the cell of its nearest pivot. A
vector looks for neighbours in the few cells whose pivots are nearest to it. How many cells that
takes is measured, not assumed: a sample of vectors is compared with all others first, and enough cells are
searched to hold LEAST_FOUND of the sample's true neighbours. Up to CELL_VECTORS vectors form one
cell, and the result is exact. Where vectors have no clusters, neighbours spread over many cells
and the search approaches comparing all pairs.

Of equal vectors, only the first few by id enter the cells; the others have these as their neighbours, so a
large group of copies costs no more than its rows. Null vectors, zero vectors and vectors with null
or non-finite numbers neither get nor are neighbours, nor do vectors of different length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.tables import materialize

NEIGHBOURS = 10
CELL_VECTORS = 4096
MOST_CELLS = 2048
LEAST_FOUND = 0.96

# The sample that pivots are fitted to, per cell, and the vectors of it that are compared with all others.
SAMPLED_PER_CELL = 8
TRIED = 256
MOST_LENGTHS = 64
PASSES = 8
BLOCK = 512

FOUND = "vec_id long, neighbour_id long, similarity double"


def _rows(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as rows of length one."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    rows = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fit_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` pivots, by k-means on the sphere. Rows of the sample come in no particular order."""
    pivots = sample[:count]
    for _ in range(PASSES):
        own = np.concatenate([(sample[i:i + BLOCK] @ pivots.T).argmax(axis=1) for i in range(0, len(sample), BLOCK)])
        sums = np.zeros_like(pivots)
        np.add.at(sums, own, sample)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        pivots = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), pivots)
    return pivots


def _best(cosines: np.ndarray, k: int) -> np.ndarray:
    """The columns of the ``k`` greatest cosines of each row, in any order."""
    k = min(k, cosines.shape[1])
    return np.argpartition(-cosines, k - 1, axis=1)[:, :k]


def _by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    for batch in batches:
        table = pa.Table.from_batches([batch])
        for length in pc.unique(batch.column("length")).to_pylist():
            yield length, table.filter(pc.equal(table["length"], length))


def _cells_needed(vectors: DataFrame, pivots: dict[int, np.ndarray], tried: dict[int, np.ndarray], k: int) -> dict[int, int]:
    """For each length, how many of the nearest cells hold LEAST_FOUND of the true neighbours of the vectors ``tried``."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, table in _by_length(batches):
            if length in tried:
                rows = _rows(table["embedding"])
                cosines = tried[length] @ rows.T
                best = _best(cosines, k + 1)
                cells = (rows @ pivots[length].T).argmax(axis=1)
                count = best.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(best.size, length)), pa.array(np.repeat(np.arange(len(best)), count)),
                     pa.array(cells[best].ravel()), pa.array(np.take_along_axis(cosines, best, axis=1).ravel())],
                    names=["length", "query", "cell", "cosine"])

    near = vectors.mapInArrow(compare, "length long, query long, cell long, cosine double")
    order = Window.partitionBy("length", "query").orderBy(F.desc("cosine"))
    # The nearest of all is the vector itself.
    true = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1).where("place > 1").toPandas()
    needed = {}
    for length, rows in true.groupby("length"):
        nearest_first = np.argsort(-(tried[length] @ pivots[length].T), axis=1, kind="stable")
        places = np.argsort(nearest_first, axis=1)[rows["query"], rows["cell"]]
        needed[length] = 1 + int(np.quantile(places, LEAST_FOUND, method="higher"))
    return needed


def _fit(vectors: DataFrame, k: int, cell_vectors: int) -> tuple[dict[int, np.ndarray], dict[int, int]]:
    """Pivots and the number of cells to search, for each length of vector that needs more than one cell."""
    counts = vectors.groupBy("length").count().where(F.col("count") > cell_vectors).orderBy(F.desc("count")).limit(MOST_LENGTHS)
    pivots, tried = {}, {}
    for length, count in counts.collect():
        cells = min(MOST_CELLS, -(-count // cell_vectors))
        share = min(1.0, max(TRIED, cells * SAMPLED_PER_CELL) / count)
        drawn = vectors.where(F.col("length") == length).where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
        sample = drawn.select("vec_id", "embedding").toArrow().sort_by("vec_id")
        if len(sample) > 1:
            rows = np.random.default_rng(0).permutation(_rows(sample["embedding"]))
            pivots[length], tried[length] = fit_pivots(rows, cells), rows[:TRIED]
    return pivots, _cells_needed(vectors, pivots, tried, k) if pivots else {}


def _cell_sizes(vectors: DataFrame, pivots: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """How many vectors belong to each cell."""
    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, table in _by_length(batches):
            if length in pivots:
                cells = (_rows(table["embedding"]) @ pivots[length].T).argmax(axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(cells), length)), pa.array(cells)], names=["length", "cell"])

    sizes = {length: np.zeros(len(cells), np.int64) for length, cells in pivots.items()}
    for length, cell, count in vectors.mapInArrow(own, "length long, cell long").groupBy("length", "cell").count().collect():
        sizes[length][cell] = count
    return sizes


def _place(vectors: DataFrame, pivots: dict[int, np.ndarray], needed: dict[int, int], k: int) -> DataFrame:
    """Each vector once for every cell that it searches; ``home`` marks the one that it belongs to.

    Where the nearest cells hold too few vectors, more are searched, so that every vector gets all its neighbours.
    """
    sizes = _cell_sizes(vectors, pivots) if pivots else {}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, table in _by_length(batches):
            if length in pivots:
                cells = np.argsort(-(_rows(table["embedding"]) @ pivots[length].T), axis=1, kind="stable")
                short = np.cumsum(sizes[length][cells], axis=1) <= k
                searched = np.maximum(needed.get(length, 1), 1 + short.sum(axis=1))
            else:
                cells, searched = np.zeros((len(table), 1), np.int64), np.ones(len(table), np.int64)
            for i in range(min(cells.shape[1], searched.max())):
                takes = searched > i
                placed = table.filter(pa.array(takes)).append_column("cell", pa.array(cells[takes, i]))
                yield from placed.append_column("home", pa.array(np.full(len(placed), i == 0))).combine_chunks().to_batches()

    return vectors.mapInArrow(place, "vec_id long, length long, embedding array<double>, cell long, home boolean")


def _search(k: int):
    """Compares the vectors that search a part of a cell with those that belong there."""
    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        members, seekers = table.filter(table["member"]), table.filter(pc.invert(table["member"]))
        found = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
        if len(members) and len(seekers):
            ids, rows = members["vec_id"].to_numpy(), _rows(members["embedding"])
            own, wanted = seekers["vec_id"].to_numpy(), _rows(seekers["embedding"])
            parts = []
            for i in range(0, len(own), BLOCK):
                block, names = wanted[i:i + BLOCK], own[i:i + BLOCK]
                best = _best(np.where(names[:, None] == ids, -np.inf, block @ rows.T), k)
                # Summed pair by pair, equal vectors get equal cosines.
                exact = np.stack([np.einsum("ij,ij->i", block, rows[column]) for column in best.T], axis=1)
                other = ids[best] != names[:, None]
                parts.append((np.repeat(names, best.shape[1])[other.ravel()], ids[best][other], exact[other]))
            found = [np.concatenate(part) for part in zip(*parts)]
        return pa.table(dict(zip(["vec_id", "neighbour_id", "similarity"], found)))

    return search


def nearest_vectors(embeddings: DataFrame, k: int = NEIGHBOURS, cell_vectors: int = CELL_VECTORS) -> DataFrame:
    """The ``k`` most similar other vectors of every vector, as ``vec_id``, ``neighbour_id``, ``rank`` and ``similarity``.

    Similarities are exact. Of the neighbours, about LEAST_FOUND or more are true nearest ones.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        finite & F.exists("embedding", lambda x: x != 0))
    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    vectors = materialize(usable.withColumn("copy", copy).where(F.col("copy") <= k + 1).select(
        "vec_id", F.size("embedding").cast("long").alias("length"), "embedding", "copy"), "distinct-vectors")

    pivots, needed = _fit(vectors.drop("copy"), k, cell_vectors)
    placed = materialize(_place(vectors.drop("copy"), pivots, needed, k), "vector-cells")
    tiles = placed.groupBy("length", "cell").agg(
        F.ceil(F.count_if("home") / cell_vectors).alias("member_tiles"), F.ceil(F.count(F.lit(1)) / cell_vectors).alias("seeker_tiles"))
    sized = placed.join(tiles.where("member_tiles > 0"), ["length", "cell"])

    def tile(tiles: str):
        return F.pmod(F.xxhash64("vec_id"), F.col(tiles))

    def every(tiles: str):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(tiles) - 1))

    columns = ["length", "cell", "vec_id", "embedding"]
    members = sized.where("home").select(*columns, F.lit(True).alias("member"), tile("member_tiles").alias("a"), every("seeker_tiles").alias("b"))
    seekers = sized.select(*columns, F.lit(False).alias("member"), every("member_tiles").alias("a"), tile("seeker_tiles").alias("b"))
    found = members.unionByName(seekers).groupBy("length", "cell", "a", "b").applyInArrow(_search(k), FOUND)

    # Copies beyond the first k + 1 are nearest to the first k.
    crowds = vectors.join(vectors.where(F.col("copy") == k + 1).select("embedding"), "embedding", "left_semi").groupBy("embedding").agg(
        F.sort_array(F.collect_list("vec_id")).alias("first"))
    others = usable.join(crowds, "embedding").where(~F.array_contains("first", F.col("vec_id"))).select(
        "vec_id", F.explode(F.slice("first", 1, k)).alias("neighbour_id"), F.lit(1.0).alias("similarity"))
    order = Window.partitionBy("vec_id").orderBy(F.desc("similarity"), "neighbour_id")
    return found.unionByName(others).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "vec_id", "neighbour_id", "rank", "similarity")
