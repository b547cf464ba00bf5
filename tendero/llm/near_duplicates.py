"""Group documents whose word shingle sets are nearly equal.

Method: every distinct shingle set gets a signature of ``CHUNKS * CHUNK`` 16-bit MinHash
values.  Signatures are cut into chunks and every chunk is indexed under each way of
leaving out one of its values, so by the pigeonhole principle two signatures that differ in
fewer than ``2 * CHUNKS`` places always share a key.  Candidates found by a shared key are
confirmed on the full shingle sets.

Groups of copies never turn into all their pairs.  Documents with equal sets are one node.
Members of a key are first compared with the key's first member only.  What stays apart
after that is compared with the rest of its neighbourhood in blocks, inside a task, and only
one link per separate group leaves the task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tendero.llm.batches import small_batches
from tendero.llm.components import connected_components
from tendero.llm.words import draws, mix, shingle_set

CHUNKS, CHUNK = 10, 6
BLOCK_SHINGLES = 2_000_000

_FACTORS = (draws(3, CHUNKS * CHUNK) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_MASKS = (draws(4, CHUNKS * CHUNK) >> np.uint64(32)).astype(np.uint32)


def signature(shingles: np.ndarray) -> np.ndarray:
    """16 bits of the MinHash value under each of the ``CHUNKS * CHUNK`` hash functions."""
    least = np.full(CHUNKS * CHUNK, 0xFFFFFFFF, np.uint32)
    high = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(high), 4096):
        np.minimum(least, ((high[i:i + 4096, None] ^ _MASKS) * _FACTORS).min(0), out=least)
    return (least * np.uint32(0x9E3779B1) >> np.uint32(16)).astype(np.uint16)


def chunk_keys(signatures: np.ndarray) -> np.ndarray:
    """Index keys of each signature (row): each chunk with each one value left out."""
    wide = signatures.astype(np.uint64)
    keys = []
    for chunk in range(CHUNKS):
        for left_out in range(CHUNK):
            key = np.full(len(wide), chunk * CHUNK + left_out, np.uint64)
            for place in range(CHUNK):
                if place != left_out:
                    key = mix(key * np.uint64(31) + wide[:, chunk * CHUNK + place] + np.uint64(1))
            keys.append(key)
    return np.stack(keys, axis=1)


def _profiles(size: int):
    schema = pa.schema([("id", pa.int64()), ("n", pa.int64()), ("set_a", pa.int64()),
                        ("set_b", pa.int64()), ("sig", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ns, digests, sigs = [], [], []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py(), size)
                ns.append(len(shingles))
                digests.append((shingles.sum(dtype=np.uint64), mix(shingles).sum(dtype=np.uint64)))
                sigs.append(signature(shingles).tobytes())
            digest = np.array(digests, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(ns, pa.int64()), pa.array(digest[:, 0]),
                 pa.array(digest[:, 1]), pa.array(sigs, pa.binary())], schema=schema)

    return run


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        sigs = np.frombuffer(b"".join(batch.column("sig").to_pylist()), np.uint16)
        keys = chunk_keys(sigs.reshape(batch.num_rows, -1))
        ids = np.repeat(batch.column("node").to_numpy(), keys.shape[1])
        yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(ids)],
                                         names=["key", "node"])


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link the members of each key to its first one; rows arrive sorted by key.

    ``crowded`` marks keys with three members or more.  The first and last key of a task may
    go on in its neighbours; their first members also leave with ``key`` set, to be joined
    with those of the other tasks.
    """
    names = ["node", "pivot", "crowded", "key"]
    carried_key, carried_pivot, carried_count, first = None, None, 0, True
    for batch in batches:
        keys, nodes = batch.column("key").to_numpy(), batch.column("node").to_numpy()
        if not len(keys):
            continue
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        counts = np.diff(np.append(starts, len(keys)))
        pivots, before = nodes[starts].copy(), np.zeros(len(starts), np.int64)
        heads = []
        if first:
            heads, first = [(int(keys[0]), int(nodes[0]))], False
        elif keys[0] == carried_key:
            pivots[0], before[0] = carried_pivot, carried_count
        pivot, total = np.repeat(pivots, counts), np.repeat(counts + before, counts)
        linked = nodes != pivot
        out = [nodes[linked], pivot[linked], total[linked] > 2, np.zeros(linked.sum(), bool)]
        carried_key, carried_pivot = keys[-1], pivots[-1]
        carried_count = int(counts[-1] + before[-1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(out[0]), pa.array(out[1]), pa.array(out[2]),
             pa.nulls(len(out[0]), pa.int64())], names=names)
        if heads:
            yield _heads(heads, names)
    if carried_key is not None:
        yield _heads([(int(carried_key), int(carried_pivot))], names)


def _heads(heads: list[tuple[int, int]], names: list[str]) -> pa.RecordBatch:
    nodes = pa.array([h[1] for h in heads], pa.int64())
    return pa.RecordBatch.from_arrays(
        [nodes, nodes, pa.array([True] * len(heads)), pa.array([h[0] for h in heads], pa.int64())],
        names=names)


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), size).tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())],
                                             names=["node", "shingles"])

    return run


def alike(common, n_a, n_b, percent: int):
    """Whether sets of ``n_a`` and ``n_b`` items with ``common`` shared ones reach the similarity."""
    return 100 * common >= percent * (n_a + n_b - common)


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b")):
                a, b = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                common = len(a) + len(b) - len(np.unique(np.concatenate([a, b]))) \
                    if alike(min(len(a), len(b)), len(a), len(b), percent) else 0
                good.append(bool(common) and bool(alike(common, len(a), len(b), percent)))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    return run


def _compare_blocks(percent: int):
    """Within one pair of blocks, link each left-over node to one node of every other group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(list(batches))
        probe = rows.column("probe").to_numpy()
        nodes, groups = rows.column("node").to_numpy(), rows.column("label").to_numpy()
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in rows.column("shingles")]
        rest = np.flatnonzero(~probe)
        links = []
        if len(rest):
            sizes = np.array([len(sets[i]) for i in rest])
            tokens = np.concatenate([sets[i] for i in rest])
            order = np.argsort(tokens, kind="stable")
            tokens, owner = tokens[order], np.repeat(np.arange(len(rest)), sizes)[order]
            for i in np.flatnonzero(probe):
                lo, hi = (np.searchsorted(tokens, sets[i], side) for side in ("left", "right"))
                found = np.repeat(lo - np.cumsum(hi - lo) + (hi - lo), hi - lo) \
                    + np.arange((hi - lo).sum())
                common = np.bincount(owner[found], minlength=len(rest))
                near = alike(common, sizes, len(sets[i]), percent) & (groups[rest] != groups[i])
                _, one = np.unique(groups[rest][near], return_index=True)
                links += [(nodes[i], b) for b in nodes[rest][near][one]]
        yield pa.RecordBatch.from_arrays(
            [pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], names=["a", "b"])

    return run


def near_duplicate_groups(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                          shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents linked by nearly equal sets of ``shingle``-word runs.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.  Two documents are
    linked when at least ``percent`` per cent of their joint shingles are common to both, and
    a group is everything reachable by links.

    Returns one row per input row: the id, ``n_shingles`` (size of its set), ``component_id``
    (smallest id of its group) and ``kept`` (whether it is that id).  Texts that are null or
    have no words have an empty set and are linked with nothing; a text with fewer words than
    ``shingle`` is one shingle.  Rows that repeat an id count as copies of one document, and a
    row without an id is a group of its own with a null ``component_id`` and ``kept`` true.
    Needs ``spark.checkpoint.dir``.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    with small_batches(docs.sparkSession):
        profiles, groups = _grouped(rows, shingle, percent)
    return profiles.join(groups, ["set_a", "set_b"], "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.when(F.col("id").isNotNull(), F.col("component")))
        .otherwise(F.col("id")).alias("component_id")).withColumn(
        "kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))


def _grouped(rows: DataFrame, shingle: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Each row's set digest and size, and the group of each distinct set."""
    profiles = rows.mapInArrow(
        _profiles(shingle), "id long, n long, set_a long, set_b long, sig binary").checkpoint()
    classes = profiles.where("id IS NOT NULL AND n > 0").groupBy("set_a", "set_b").agg(
        F.min("id").alias("node"), F.first("sig").alias("sig")).checkpoint()

    keys = classes.select("node", "sig").mapInArrow(_keys, "key long, node long")
    stars = keys.repartitionByRange("key", "node").sortWithinPartitions("key", "node").mapInArrow(
        _stars, "node long, pivot long, crowded boolean, key long")
    stars = stars.groupBy("node", "pivot", "key").agg(F.max("crowded").alias("crowded")).checkpoint()
    ends = stars.where("key IS NOT NULL")
    joined = ends.groupBy("key").agg(F.min("pivot").alias("first")).join(ends, "key").select(
        "node", F.col("first").alias("pivot"), "crowded").where("node <> pivot")
    near = stars.where("key IS NULL").select("node", "pivot", "crowded").union(joined)

    members = near.select("node").union(near.select("pivot")).distinct()
    sets = rows.withColumnRenamed("id", "node").join(members, "node").mapInArrow(
        _sets(shingle), "node long, shingles binary").dropDuplicates(["node"]).checkpoint()
    pairs = near.select(F.greatest("node", "pivot").alias("a"), F.least("node", "pivot").alias("b"))
    links = pairs.distinct().join(
        sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a").join(
        sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")), "b").mapInArrow(
        _confirm(percent), "a long, b long").checkpoint()
    links = links.union(_links_of_leftovers(near, links, sets, percent))

    found = connected_components(links).select(F.col("node"), "component")
    groups = classes.select("set_a", "set_b", "node").join(found, "node", "left").select(
        "set_a", "set_b", F.coalesce("component", "node").alias("component"))
    return profiles, groups


def _links_of_leftovers(near: DataFrame, links: DataFrame, sets: DataFrame,
                        percent: int) -> DataFrame:
    """Links between members of crowded keys that the first comparison left apart.

    The documents chained by crowded keys form a neighbourhood.  Its largest linked group
    needs no further comparison inside; every other document is compared with the whole
    neighbourhood, in blocks of about ``BLOCK_SHINGLES`` shingles.
    """
    areas = connected_components(near.where("crowded").select(
        F.col("node").alias("a"), F.col("pivot").alias("b")))
    labels = connected_components(links).withColumnRenamed("component", "label")
    placed = areas.withColumnRenamed("component", "area").join(labels, "node", "left").withColumn(
        "label", F.coalesce("label", "node")).join(
        sets.select("node", F.length("shingles").alias("bytes")), "node").checkpoint()
    by_label = placed.groupBy("area", "label").agg(F.count("*").alias("n"),
                                                   F.sum("bytes").alias("bytes"))
    split = by_label.groupBy("area").agg(
        F.max(F.struct("n", "label", "bytes")).alias("most"), F.count("*").alias("labels"),
        F.sum("bytes").alias("bytes")).where("labels > 1").select(
        "area", F.col("most.label").alias("main"),
        F.ceil(F.col("bytes") / (8 * BLOCK_SHINGLES)).alias("blocks"),
        F.ceil((F.col("bytes") - F.col("most.bytes")) / (8 * BLOCK_SHINGLES)).alias("probe_blocks"))
    rows = placed.join(split, "area")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n).cast("int") - 1))
    part = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    probes = rows.where("label <> main").select(
        "area", "node", "label", F.lit(True).alias("probe"), part("probe_blocks").alias("i"),
        every("blocks").alias("j"))
    rest = rows.select("area", "node", "label", F.lit(False).alias("probe"),
                       every("probe_blocks").alias("i"), part("blocks").alias("j"))
    return probes.union(rest).join(sets, "node").groupBy("area", "i", "j").applyInArrow(
        _compare_blocks(percent), "a long, b long")


def drop_near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                         shingle: int = 5, percent: int = 80) -> DataFrame:
    """The input rows with only one row left of each group of nearly equal texts.

    Groups are those of ``near_duplicate_groups``, but each row counts by itself: rows without an
    id and rows that repeat an id are grouped by their own texts.  The row with the smallest id
    stays, one without an id only if its whole group has none.  Of rows equal in id and text any
    one stays.  Rows without words all stay.  Needs ``spark.checkpoint.dir``.
    """
    rows = docs.withColumn("_row", F.xxhash64(id_col, text_col))
    groups = near_duplicate_groups(rows, id_col="_row", text_col=text_col, shingle=shingle,
                                   percent=percent)
    ids = rows.select("_row", F.col(id_col).alias("id")).distinct()
    kept = groups.groupBy("_row", "component_id").agg(F.count_if(F.col("n_shingles") > 0).alias("equal")) \
        .join(ids, "_row").groupBy("component_id").agg(
        F.min(F.struct(F.isnull("id").alias("unnamed"), "id", "_row", "equal")).alias("least")) \
        .select("least._row", "least.equal").checkpoint()
    left = rows.join(kept.where("equal <= 1"), "_row", "left_semi")
    several = kept.where("equal > 1")
    if not several.isEmpty():
        left = left.union(rows.join(several, "_row", "left_semi").dropDuplicates(["_row"]))
    return left.drop("_row")
