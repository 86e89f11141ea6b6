"""Near-duplicate vectors by a pigeonhole join over rotated subspaces.

Vectors of length 1 with a cosine of at least c lie within a squared distance of
2 (1 - c).  A rotation spreads that distance over all coordinates; cut into blocks of a
few coordinates each, at least one block of such a pair holds no more than its
proportional share of the budget.  Each block is therefore range-joined under its share,
and every pair that is found in any block is checked in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlake.llm.components import connected_components
from marginlake.session import checkpoint_dir

PACKED = 30_000  # vectors that a task packs at a time
SLACK = 1e-5  # added to squared distances, for single-precision coordinates
PACK = "size int, block int, cell int, ids binary, points binary"


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """The vectors of a list column, all of the given size, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def rotation(size: int) -> np.ndarray:
    """A fixed random rotation of vectors of the given size."""
    return np.linalg.qr(np.random.RandomState(size).standard_normal((size, size)))[0]


def block_edges(size: int, width: int) -> np.ndarray:
    """The first coordinate of each block, and the end."""
    return np.linspace(0, size, max(1, round(size / width)) + 1).astype(int)


def _packs(vectors: DataFrame, budget: float, width: int, homes: bool) -> DataFrame:
    """Vectors packed by block and cell: in their own cell, or in all cells within the block's budget.

    A cell is an orthant: the signs of the block's coordinates.  To reach another one, a
    vector must cross zero in each coordinate whose sign differs, so the squares of those
    coordinates must fit the budget.  Of two vectors only the one in the lower cell goes
    to the other's.
    """
    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= PACKED:
                yield pa.concat_batches(held)
                held = []
        if held:
            yield pa.concat_batches(held)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in gathered(batches):
            sizes = batch.column("embedding").value_lengths().to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                unit = matrix(part.column("embedding"), size)
                unit = (unit / np.linalg.norm(unit, axis=1, keepdims=True)) @ rotation(size)
                ids = part.column("id").to_numpy()
                edges = block_edges(size, width)
                rows = []
                for block, (first, last) in enumerate(zip(edges, edges[1:])):
                    points = np.ascontiguousarray(unit[:, first:last], np.float32)
                    signs = 1 << np.arange(last - first)
                    own = (points > 0) @ signs
                    at, cells = np.arange(len(ids)), own
                    if not homes:
                        changes = np.arange(1 << (last - first))
                        cost = points**2 @ ((changes[None] & signs[:, None]) > 0).astype(np.float32)
                        at, change = np.nonzero(cost <= budget * (last - first) / size + SLACK)
                        cells = own[at] ^ changes[change]
                        at, cells = at[cells >= own[at]], cells[cells >= own[at]]
                    order = np.argsort(cells, kind="stable")
                    at, cells = at[order], cells[order]
                    starts = np.flatnonzero(np.diff(cells, prepend=-1))
                    for start, end in zip(starts, [*starts[1:], len(cells)]):
                        chosen = at[start:end]
                        rows.append((int(size), block, int(cells[start]), ids[chosen].tobytes(),
                                     points[chosen].tobytes()))
                    if len(rows) > 512 or last == size:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(x, t) for x, t in zip(zip(*rows), [pa.int32()] * 3 + [pa.binary()] * 2)],
                            ["size", "block", "cell", "ids", "points"])
                        rows = []

    return vectors.mapInArrow(pack, PACK)


def close_in_a_block(vectors: DataFrame, budget: float, width: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of vectors that are within the budget's share in at least one block."""
    own, reached = _packs(vectors, budget, width, True), _packs(vectors, budget, width, False)
    reached = reached.withColumnsRenamed({"ids": "other_ids", "points": "other_points"})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                x, y = (np.frombuffer(row[k], np.int64) for k in ("ids", "other_ids"))
                edges = block_edges(row["size"], width)
                length = edges[row["block"] + 1] - edges[row["block"]]
                p, q = (np.frombuffer(row[k], np.float32).reshape(-1, length) for k in ("points", "other_points"))
                most = np.float32(budget * length / row["size"] + SLACK)
                # One product gives the squared distances, less the budget's share.
                p = np.column_stack([p, (p**2).sum(1), np.ones(len(p), np.float32)])
                q = np.column_stack([-2 * q, np.ones(len(q), np.float32), (q**2).sum(1) - most])
                for start in range(0, len(q), 4096):
                    part = q[start:start + 4096]
                    i, j = np.divmod(np.flatnonzero((p @ part.T).ravel() <= 0), len(part))
                    a, b = x[i], y[start + j]
                    a, b = np.minimum(a, b)[a != b], np.maximum(a, b)[a != b]
                    if len(a):
                        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    joined = own.join(reached, ["size", "block", "cell"])
    return joined.mapInArrow(compare, "a long, b long").distinct()


def cosine_pairs(pairs: DataFrame, vectors: DataFrame, least: float) -> DataFrame:
    """The pairs whose cosine, in double precision, is at least ``least``."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("x").value_lengths().to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                x, y = matrix(part.column("x"), size), matrix(part.column("y"), size)
                cosine = (x * y).sum(1) / np.sqrt((x * x).sum(1) * (y * y).sum(1))
                yield part.select(["a", "b"]).filter(pa.array(cosine >= least))

    joined = (pairs.join(vectors.select(F.col("id").alias("a"), F.col("embedding").alias("x")), "a")
              .join(vectors.select(F.col("id").alias("b"), F.col("embedding").alias("y")), "b"))
    return joined.select("a", "b", "x", "y").mapInArrow(check, "a long, b long")


def near_vectors(vectors: DataFrame, least_cosine: float = 0.95, width: int = 8, id_column: str = "vec_id",
                 vector_column: str = "embedding") -> DataFrame:
    """Link all vectors with a cosine of at least ``least_cosine`` and group what is linked.

    Equal vectors are joined once, through one of them, and counted by their number.
    Blocks have about ``width`` coordinates.

    Returns one row per input row: the id, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable by links, its own included) and ``kept`` (the
    id is the component's).  Vectors that are null, empty, zero or hold a null or
    non-finite component link with nothing, and neither do vectors of different sizes.
    Further columns are ignored.
    """
    checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("embedding"))
    usable = F.coalesce(
        (F.size("embedding") > 0)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0), F.lit(False))
    valid = rows.where(usable)
    classes = valid.groupBy("embedding").agg(F.min("id").alias("id"), F.count("*").alias("n")).checkpoint()
    packed = classes.coalesce(-(-classes.count() // PACKED) or 1)  # few large packs rather than many small ones
    links = cosine_pairs(close_in_a_block(packed, 2 * (1 - least_cosine), width), classes, least_cosine).checkpoint()
    sizes = classes.select("id", "n")
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    linked = both.join(sizes.withColumnRenamed("id", "b"), "b").groupBy("a").agg(F.sum("n").alias("others"))
    described = (classes.join(linked.withColumnRenamed("a", "id"), "id", "left")
                 .join(connected_components(links), "id", "left")
                 .select("embedding", F.coalesce("component_id", "id").alias("component_id"),
                         (F.coalesce("others", F.lit(0)) + F.col("n") - 1).alias("n_links")))
    found = valid.join(described, "embedding").select("id", "n_links", "component_id")
    alone = rows.where(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return found.unionByName(alone).select(F.col("id").alias(id_column), "n_links", "component_id",
                                           (F.col("id") == F.col("component_id")).alias("kept"))
