"""Near-duplicate embeddings by product quantisation, confirmed by exact cosine.

Unit vectors lie in inverted lists around coarse centroids; what is left after
the centroid is coded by subspace, and the error of each code is kept.  A query
probes every list that can hold a vector close enough: one within the wanted
distance of the border between that list and its own.  Table lookups give the
distance to each code; less the code's error, it never exceeds the true one, so
the exact check that follows sees every link.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgelens.llm.components import connected_components
from lodgelens.llm.tables import stored

COSINE = 0.98
#: Vectors that the centroids and codebooks are fitted on at most; an even sample by hash of the id.
TRAINING_VECTORS = 10_000
SUBSPACES, CODES = 8, 16
#: Inverted lists: one for so many distinct vectors, within these bounds.
VECTORS_PER_LIST, FEWEST_LISTS, MOST_LISTS = 10_000, 64, 1024
#: Vectors of one list, and queries to it, that a task compares at a time.
BLOCK = 2000
_SLACK = 1e-4  # for sums in single precision


def cluster(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Centroids by Lloyd's method, started from evenly spaced points."""
    centers = points[np.linspace(0, len(points) - 1, min(k, len(points))).astype(int)].copy()
    for _ in range(rounds):
        nearest = ((centers**2).sum(1) - 2 * points @ centers.T).argmin(1)
        for c in np.unique(nearest):
            centers[c] = points[nearest == c].mean(0)
    return np.unique(centers, axis=0)


class Index:
    """Coarse centroids and one codebook per subspace, fitted on a bounded sample of unit vectors."""

    def __init__(self, sample: np.ndarray, lists: int = FEWEST_LISTS) -> None:
        self.centers = cluster(sample, lists)
        rest = sample - self.centers[self.distances(sample).argmin(1)]
        self.parts = np.array_split(np.arange(sample.shape[1]), min(SUBSPACES, sample.shape[1]))
        self.books = [cluster(rest[:, part], CODES) for part in self.parts]

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """Squared distances to the coarse centroids."""
        return (vectors**2).sum(1)[:, None] + (self.centers**2).sum(1) - 2 * vectors @ self.centers.T

    def probes(self, vectors: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """Own list of each vector, and a mask of all lists that can hold something within ``reach``."""
        squares = self.distances(vectors)
        own = squares.argmin(1)
        apart = np.sqrt(np.maximum(((self.centers[:, None] - self.centers) ** 2).sum(2), 1e-12))[own]
        border = (squares - squares[np.arange(len(own)), own][:, None]) / (2 * apart)
        return own, border <= reach + _SLACK

    def encode(self, vectors: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Subspace codes of what the centroid leaves, and the distance from vector to code."""
        rest = vectors - self.centers[own]
        codes, error = np.empty((len(vectors), len(self.parts)), np.uint8), np.zeros(len(vectors))
        for s, (part, book) in enumerate(zip(self.parts, self.books)):
            squares = ((rest[:, part][:, None] - book) ** 2).sum(2)
            codes[:, s] = squares.argmin(1)
            error += squares.min(1)
        return codes, np.sqrt(error)

    def lookup(self, queries: np.ndarray, place: int, codes: np.ndarray) -> np.ndarray:
        """Distance of every query to every code of one list, summed from one table per subspace."""
        rest = queries - self.centers[place]
        squares = np.zeros((len(queries), len(codes)))
        for s, (part, book) in enumerate(zip(self.parts, self.books)):
            squares += ((rest[:, part][:, None] - book) ** 2).sum(2)[:, codes[:, s]]
        return np.sqrt(squares)


def _unit_vectors(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Unit vectors as bytes and a digest of each; NULL for vectors that link with nothing."""
        for batch in batches:
            units, keys = [], []
            for vector, label in zip(batch.column("vector").to_pylist(), batch.column("label").to_pylist(), strict=True):
                values = np.zeros(size)
                if label is not None and vector and None not in vector:
                    values[: len(vector)] = vector
                length = np.linalg.norm(values)
                usable = np.isfinite(length) and length > 0
                units.append((values / length).tobytes() if usable else None)
                keys.append(xxhash.xxh3_128_digest(values + 0.0) if usable else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), pa.array(units, pa.binary()), pa.array(keys, pa.binary())],
                names=["id", "label", "unit", "key"])

    return normalise


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.stack([np.frombuffer(v) for v in column.to_pylist()]) if len(column) else np.empty((0, 0))


def _compare(index: Index, cosine: float) -> Callable[[pa.Table], pa.Table]:
    reach = (2 - 2 * cosine) ** 0.5

    def compare(cell: pa.Table) -> pa.Table:
        """Links between a list's vectors and its queries: their number per query, and a tree instead of all pairs."""
        ids, copies = (cell.column(c).to_numpy() for c in ("id", "copies"))
        units, query = _matrix(cell.column("unit")), cell.column("query").to_numpy(zero_copy_only=False)
        asked, held = np.flatnonzero(query), np.flatnonzero(~query)
        place = cell.column("place")[0].as_py()
        codes, error = index.encode(units[held], np.full(len(held), place))
        links, root = np.zeros(len(ids), np.int64), np.unique(ids, return_inverse=True)[1]
        names, found = np.unique(ids), []
        for rows in np.array_split(asked, len(asked) // 256 + 1):
            a, b = np.nonzero(index.lookup(units[rows], place, codes) <= reach + error + _SLACK)
            a, b = rows[a], held[b]
            exact = np.einsum("ij,ij->i", units[a], units[b]) >= cosine if len(a) else np.zeros(0, bool)
            a, b = a[exact & (ids[a] != ids[b])], b[exact & (ids[a] != ids[b])]
            np.add.at(links, a, copies[b])
            found.append(np.stack([root[a], root[b]]))
        one, two = np.concatenate(found, axis=1) if found else np.empty((2, 0), int)
        least = np.arange(len(names))
        while True:
            lower = least.copy()
            np.minimum.at(lower, one, least[two])
            np.minimum.at(lower, two, least[one])
            lower = lower[lower]
            if (lower == least).all():
                break
            least = lower
        return pa.table({"id": ids, "n_links": links, "other": names[least[root]]}).filter(pa.array(links + (least[root] != root) > 0))

    return compare


def group_near_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", cosine: float = COSINE
) -> DataFrame:
    """``(id, n_links, component_id, kept)`` for every row; ids are whole numbers.

    Vectors of equal label are linked at ``cosine`` or more.  ``component_id``
    is the smallest id that links reach.  Vectors that are NULL or zero, hold
    NULL or non-finite components or lack a label link with nothing; shorter
    vectors count as padded with zeros.  Equal vectors are compared once and
    counted in full.  An empty table gives an empty one, other columns are
    ignored.
    """
    raw = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
                         F.col(vector_col).cast("array<double>").alias("vector"))
    size = raw.agg(F.max(F.size("vector"))).first()[0] or 0
    units = stored(raw.mapInArrow(_unit_vectors(max(size, 1)), "id long, label string, unit binary, key binary"), "units")
    usable = units.filter("key is not null")
    copies = stored(usable.groupBy("label", "key").agg(F.min("id").alias("rep"), F.count("*").alias("copies")), "copies")
    classes = usable.join(copies, ["label", "key"]).filter("id = rep").dropDuplicates(["label", "key"]).select("id", "label", "copies", "unit")
    sample = classes.orderBy(F.xxhash64("id")).limit(TRAINING_VECTORS).select("unit").toPandas()["unit"]
    links, groups = "id long, n_links long, other long", None
    if len(sample):
        lists = min(max(copies.count() // VECTORS_PER_LIST, FEWEST_LISTS), MOST_LISTS)
        index = Index(np.stack([np.frombuffer(v) for v in sample]), lists)
        reach = (2 - 2 * cosine) ** 0.5

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            """Each vector once in its own list, and once as a query in every list it probes."""
            for batch in batches:
                own, near = index.probes(_matrix(batch.column("unit")), reach)
                row, probe = np.nonzero(near)
                rows, places = np.append(np.arange(len(own)), row), np.append(own, probe)
                query = np.arange(len(rows)) >= len(own)
                yield pa.RecordBatch.from_arrays(
                    [*batch.take(pa.array(rows)).columns, pa.array(places, pa.int32()), pa.array(query)],
                    names=["id", "label", "copies", "unit", "place", "query"])

        placed = stored(classes.mapInArrow(place, "id long, label string, copies long, unit binary, place int, query boolean"), "placed")
        # Vectors and queries of a list are split apart, so a short list is copied for its many queries and not they for it.
        sizes = placed.groupBy("label", "place").agg(F.count_if("query").alias("asked"), F.count_if(~F.col("query")).alias("held"))
        asked, held = (F.ceil(F.col(c) / BLOCK).cast("int") for c in ("asked", "held"))
        cells = placed.join(sizes.filter("held > 0"), ["label", "place"])
        cells = cells.withColumn("mine", F.pmod(F.xxhash64("id"), F.when(F.col("query"), asked).otherwise(held)).cast("int")).withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.when(F.col("query"), held).otherwise(asked) - 1)))
        cells = cells.groupBy("label", "place", F.when(F.col("query"), F.col("mine")).otherwise(F.col("other")),
                              F.when(F.col("query"), F.col("other")).otherwise(F.col("mine")))
        found = stored(cells.applyInArrow(_compare(index, cosine), links), "vector-links")
        groups = connected_components(found.select("id", "other"))
        found = found.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    else:
        found, groups = (vectors.sparkSession.createDataFrame([], s) for s in ("id long, n_links long", "id long, component_id long"))
    return (
        units.join(copies, ["label", "key"], "left")
        .join(found.withColumnRenamed("id", "rep"), "rep", "left").join(groups.withColumnRenamed("id", "rep"), "rep", "left")
        .select("id", (F.coalesce("n_links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
                F.coalesce("component_id", "rep", "id").alias("component_id"))
        .withColumn("kept", F.col("id").eqNullSafe(F.col("component_id")))
    )
