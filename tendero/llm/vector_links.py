"""Link vectors whose cosine reaches a bound, found through shared spherical-cap filters.

A filter is a direction together with all unit vectors close to it.  Directions form a product
code: the (randomly rotated) space is cut into ``PARTS`` parts with ``WORDS`` random unit vectors
each, and every combination is one direction.  The bound is set per vector so that it exceeds it with ``LISTED`` directions, and these
are listed by combining the best scores per part.
Vectors that share a filter are compared in double precision, inside a task, and a pair counts in
the smallest filter it shares.  Equal vectors are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, FloatType

from tendero.llm.components import connected_components
from tendero.llm.words import draws

PARTS, WORDS, LISTED = 3, 64, 40
BLOCK = 1000


def _normal(seed: int, *shape: int) -> np.ndarray:
    u = (draws(seed, 2 * int(np.prod(shape))).reshape(2, *shape).astype(float) + 0.5) / 2.0 ** 64
    return np.sqrt(-2 * np.log(u[0])) * np.cos(2 * np.pi * u[1])


class CapFilters:
    """The filters for vectors of one length, the same in every process."""

    def __init__(self, size: int):
        self.turn = np.linalg.qr(_normal(11, size, size))[0]
        self.parts = np.array_split(np.arange(size), min(PARTS, size))
        self.codes = []
        for k, part in enumerate(self.parts):
            code = _normal(12 + k, WORDS, len(part))
            self.codes.append(code / np.linalg.norm(code, axis=1, keepdims=True))

    def listed(self, vector: np.ndarray) -> np.ndarray:
        """The sorted names of the ``LISTED`` filters that reach deepest into the unit vector's side.

        The best sums over several parts only ever extend the best sums over fewer parts, so
        each step keeps ``LISTED`` of them.
        """
        vector = vector @ self.turn
        names, sums = np.zeros(1, np.int64), np.zeros(1)
        for code, part in zip(self.codes, self.parts):
            both = (sums[:, None] + code @ vector[part]).ravel()
            best = np.argpartition(-both, LISTED)[:LISTED] if len(both) > LISTED else np.arange(len(both))
            names, sums = names[best // WORDS] * WORDS + best % WORDS, both[best]
        return np.sort(names)


def _valid(kind: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for values in batch.column(1):
                vector = np.array([np.nan if x is None else x for x in values.as_py() or ()], kind)
                usable = len(vector) and np.isfinite(vector).all() and vector.any()
                out.append((vector + np.zeros(1, kind)).tobytes() if usable else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.binary())],
                                             names=["id", "vector"])

    return run


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1 in double precision, without overflow or underflow on the way."""
    vectors = vectors.astype(float)
    vectors /= np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _list_filters(kind: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters: dict[int, CapFilters] = {}
        for batch in batches:
            units = [_unit(np.frombuffer(x.as_buffer(), kind)[None])[0] for x in batch.column("vector")]
            found = []
            for unit in units:
                if len(unit) not in filters:
                    filters[len(unit)] = CapFilters(len(unit))
                found.append(filters[len(unit)].listed(unit))
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), pa.array([len(u) for u in units], pa.int32()),
                 pa.array(found, pa.list_(pa.int32()))], names=["node", "size", "filters"])

    return run


GROUP = ["size", "filter", "i", "j"]


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted rows in parts that end where a group ends, with the places where groups start."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([held, rows]) if held else rows
        if not len(rows):
            continue
        new = np.zeros(len(rows), bool)
        new[0] = True
        for name in GROUP:
            key = rows.column(name).to_numpy()
            new[1:] |= key[1:] != key[:-1]
        starts = np.flatnonzero(new)
        if len(starts) > 1:
            yield rows.slice(0, starts[-1]), starts[:-1]
        held = rows.slice(starts[-1])
    if held:
        yield held, np.zeros(1, np.int64)


def _first_shared(here: int, linked: np.ndarray, lists: list[np.ndarray]) -> np.ndarray:
    """The linked pairs that share no filter smaller than this one."""
    earlier = [x[x < here] for x in lists]
    _, at, uses = np.unique(np.concatenate(earlier), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(lists)), [len(x) for x in earlier])
    columns = np.cumsum(uses > 1) - 1
    for start in range(0, int((uses > 1).sum()), 4096):
        use = (uses[at] > 1) & (columns[at] >= start) & (columns[at] < start + 4096)
        held = np.zeros((len(lists), 4096), np.float32)
        held[owner[use], columns[at[use]] - start] = 1
        linked = linked & (held @ held.T == 0)
    return linked


def _compare(bound: float, kind: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, starts in _whole_groups(batches):
            nodes, copies, block = (rows.column(c).to_numpy() for c in ("node", "copies", "block"))
            here, split = rows.column("filter").to_numpy(), (rows.column("i").to_numpy() != rows.column("j").to_numpy())
            vectors, filters = rows.column("vector"), rows.column("filters")
            out = []
            for start, end in zip(starts, np.append(starts[1:], len(rows))):
                data = b"".join(vectors.slice(start, end - start).to_pylist())
                units = _unit(np.frombuffer(data, kind).reshape(end - start, -1))
                linked = units @ units.T >= bound
                np.fill_diagonal(linked, False)
                if split[start]:
                    linked &= block[start:end, None] != block[start:end]
                if not linked.any():
                    continue
                lists = [np.array(x, np.int64) for x in filters.slice(start, end - start).to_pylist()]
                counts = _first_shared(here[start], linked, lists) @ copies[start:end]
                root = nodes[start:end]
                while True:
                    least = np.minimum(root, np.where(linked, root, np.iinfo(np.int64).max).min(1))
                    if (least == root).all():
                        break
                    root = least
                some = linked.any(1)
                out.append((nodes[start:end][some], counts[some], root[some]))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*out)],
                    names=["node", "links", "root"])

    return run


def link_vectors(vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding",
                 cosine: float = 0.9) -> DataFrame:
    """Count each vector's links and group the vectors that links connect.

    Two vectors of one length are linked if their cosine is at least ``cosine``.  No pair below it
    is linked; a pair at 0.9 shares no filter, and is then missed, in fewer than one in a hundred
    cases, a closer pair far more rarely.

    Returns one row per input row: the id, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable, itself included) and ``kept`` (whether it is that id).
    Vectors that are null, empty, zero or hold a null or non-finite number have no links, and
    neither have rows without an id.  Needs ``spark.checkpoint.dir``.
    """
    kind = "f4" if vectors.schema[vector_col].dataType == ArrayType(FloatType()) else "f8"
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col)).mapInArrow(
        _valid(kind), "id long, vector binary").checkpoint()
    classes = rows.where("id IS NOT NULL AND vector IS NOT NULL").groupBy("vector").agg(
        F.min("id").alias("node"), F.count("*").alias("copies")).checkpoint()
    filters = classes.select("node", "vector").mapInArrow(
        _list_filters(kind), "node long, size int, filters array<int>").checkpoint()
    held = filters.select("node", "size", F.explode("filters").alias("filter"))
    crowds = held.groupBy("size", "filter").agg(F.count("*").alias("n")).where("n > 1").select(
        "size", "filter", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    placed = held.join(crowds, ["size", "filter"]).withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "node", "size", "filter", "block", F.least("block", "other").alias("i"),
        F.greatest("block", "other").alias("j"))
    found = placed.join(classes, "node").join(filters.select("node", "filters"), "node").repartition(
        *GROUP).sortWithinPartitions(*GROUP).mapInArrow(
        _compare(cosine, kind), "node long, links long, root long").checkpoint()

    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    result = classes.join(links, "node", "left").join(groups, "node", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component"))
    return rows.join(result, "vector", "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("id").isNotNull(), F.coalesce("n_links", F.lit(0))).otherwise(0).alias("n_links"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id")
    ).withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
