"""Mine hard negatives: rows of another label that score almost as high as an anchor's positives.

Vectors are stored column by column in stripes.  For one anchor a stripe's dimensions are read in
the order of the anchor's magnitudes, largest first.  The smallest and largest value of each
unread dimension bound what it can still add to a score, and rows that can no longer enter any
result drop out of the candidates.  Those that stay to the end have exact scores.

Anchors are a stated set of queries against all rows.  Groups of anchors meet stripes one by one,
so a task never holds more than one group and one stripe.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from tendero.llm.batches import small_batches
from tendero.session import run_dir

ANCHORS_PER_GROUP = 4096
READ_AT_ONCE = 8
_STRIPE = "ids binary, labels binary, width int, dimensions binary"
_GROUP = _STRIPE + ", windows array<array<struct<name:bigint,low:bigint,high:bigint>>>"
_FOUND = "anchor bigint, name bigint, id bigint, score bigint"
_ANY = np.iinfo(np.int64).max // 4


def _columnar(windows: bool):
    """Turn a batch of rows (id, label, vector, windows) into one row of columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            lengths = batch.column(2).value_lengths().to_numpy()
            width = int(lengths.max())
            values = np.zeros((batch.num_rows, width), np.int64)
            values[np.arange(width) < lengths[:, None]] = batch.column(2).flatten().to_numpy()
            arrays = [pa.array([batch.column(i).to_numpy().astype(np.int64).tobytes()], pa.binary())
                      for i in (0, 1)]
            arrays += [pa.array([width], pa.int32()), pa.array([values.T.tobytes()], pa.binary())]
            if windows:
                arrays.append(pa.ListArray.from_arrays([0, batch.num_rows], batch.column(3)))
            yield pa.RecordBatch.from_arrays(arrays, names=["ids", "labels", "width", "dimensions", "windows"][:len(arrays)])
    return run


def best_in_windows(columns: np.ndarray, anchor: np.ndarray, usable: np.ndarray, ids: np.ndarray,
                    windows: list[tuple[int, int]], keep: int, least: np.ndarray | None = None,
                    most: np.ndarray | None = None) -> list[tuple[np.ndarray, np.ndarray]]:
    """The ``keep`` best rows whose inner product with ``anchor`` lies in each window.

    ``columns`` holds one row per dimension, ``usable`` marks the rows that may be found and
    ``least`` and ``most`` are the extremes of each dimension.  Returns places and scores per
    window, higher scores first, ties by smaller ``ids``.
    """
    least = columns.min(1) if least is None else least
    most = columns.max(1) if most is None else most
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.sort(np.stack([anchor * least, anchor * most]), axis=0)[:, order]
    rest_low, rest_high = (np.append(np.cumsum(e[::-1])[::-1], 0) for e in ends)
    alive = np.flatnonzero(usable)
    scores = np.zeros(len(alive), np.int64)
    for start in range(0, len(order), READ_AT_ONCE):
        part = order[start:start + READ_AT_ONCE]
        for d in part:
            scores += anchor[d] * (columns[d] if len(alive) == columns.shape[1] else columns[d][alive])
        low, high = scores + rest_low[start + len(part)], scores + rest_high[start + len(part)]
        stays = np.zeros(len(alive), bool)
        for floor, ceiling in windows:
            possible = (high >= floor) & (low <= ceiling)
            sure = low[(low >= floor) & (high <= ceiling)]
            if len(sure) > keep:
                possible &= high >= np.partition(sure, len(sure) - keep)[len(sure) - keep]
            stays |= possible
        alive, scores = alive[stays], scores[stays]
    out = []
    for floor, ceiling in windows:
        inside = np.flatnonzero((scores >= floor) & (scores <= ceiling))
        best = inside[np.lexsort((ids[alive[inside]], -scores[inside]))[:keep]]
        out.append((alive[best], scores[best]))
    return out


def _search(same_label: bool, keep: int):
    """Scan one stripe for all anchors of one group."""
    def matrix(row: dict, name: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return (np.frombuffer(row[f"{name}ids"], np.int64), np.frombuffer(row[f"{name}labels"], np.int64),
                np.frombuffer(row[f"{name}dimensions"], np.int64).reshape(row[f"{name}width"], -1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in range(batch.num_rows):
                row = batch.slice(number, 1).to_pylist()[0]
                ids, labels, columns = matrix(row, "")
                anchor_ids, anchor_labels, anchors = matrix(row, "anchor_")
                width = min(len(columns), len(anchors))          # absent components count as 0
                columns, anchors = columns[:width], anchors[:width]
                least, most = columns.min(1, initial=0), columns.max(1, initial=0)
                found: list[tuple] = []
                for i, windows in enumerate(row["anchor_windows"]):
                    usable = (labels == anchor_labels[i]) == same_label
                    usable &= ids != anchor_ids[i]
                    best = best_in_windows(columns, anchors[:, i], usable, ids,
                                           [(w["low"], w["high"]) for w in windows], keep, least, most)
                    for window, (places, scores) in zip(windows, best):
                        found += [(anchor_ids[i], window["name"], ids[p], s) for p, s in zip(places, scores)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(f[k]) for f in found], pa.int64()) for k in range(4)],
                    names=["anchor", "name", "id", "score"])
    return run


def _best_rows(stripes: DataFrame, anchors: DataFrame, folder: str, same_label: bool, keep: int) -> DataFrame:
    """The best ``keep`` rows of all stripes for each anchor's windows, with ``rank`` from 1."""
    spark = stripes.sparkSession
    groups = 1 + anchors.count() // ANCHORS_PER_GROUP
    with small_batches(spark, "32m"):
        anchors.coalesce(groups).mapInArrow(_columnar(True), _GROUP).write.parquet(folder)
    asked = spark.read.parquet(folder)
    n_groups, n_stripes = asked.count(), stripes.count()
    # Each stripe has one lane and meets every group; each group is copied to every lane.
    lanes = stripes.withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(max(1, n_stripes)))).withColumn(
        "group", F.explode(F.sequence(F.lit(0), F.lit(max(0, n_groups - 1)))))
    copies = asked.select(*[F.col(c).alias(f"anchor_{c}") for c in asked.columns]).withColumn(
        "group", F.pmod(F.xxhash64("anchor_ids"), F.lit(max(1, n_groups))).cast("int")).withColumn(
        "lane", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(max(0, n_stripes - 1)).cast("bigint"))))
    found = lanes.join(copies, ["lane", "group"]).drop("lane", "group").mapInArrow(
        _search(same_label, keep), _FOUND)
    by_score = Window.partitionBy("anchor", "name").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= keep)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, *, id_col: str = "vec_id",
                        label_col: str = "label", vector_col: str = "embedding", positives: int = 5,
                        negatives: int = 5, nearest: int = 100, farthest: int = 80) -> DataFrame:
    """For each anchor and positive: the best rows of other labels in a window below the positive.

    ``vector_col`` holds arrays of whole numbers; a score is the inner product with the anchor.
    An anchor's positives are its ``positives`` best other rows of the same label.  A negative's
    score lies between ``farthest`` and ``nearest`` percent of the positive's; the ``negatives``
    best are returned: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score``, ``negative_score``.  Equal scores rank by smaller id.

    Rows with a null id, label or vector, or a null component, take no part.  Shorter vectors
    count as filled up with zeros.  A row with an anchor's own id is not its partner; an id that
    repeats among anchors is asked once, with its smallest label and vector.
    """
    spark = vectors.sparkSession
    folder = run_dir(spark, "hard_negatives")
    rows = vectors.where(
        F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull()
        & ~F.exists(F.coalesce(F.col(vector_col), F.array()), lambda x: x.isNull())).select(
        F.col(id_col).cast("bigint").alias("id"), F.xxhash64(label_col).alias("label"),
        F.col(vector_col).cast("array<bigint>").alias("vector"), is_anchor.alias("is_anchor"))
    with small_batches(spark, "32m"):
        rows.drop("is_anchor").mapInArrow(_columnar(False), _STRIPE).write.parquet(f"{folder}/stripes")
    stripes = spark.read.parquet(f"{folder}/stripes")
    anchors = rows.where("is_anchor").groupBy("id").agg(
        F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    whole = F.array(F.struct(F.lit(0).cast("bigint").alias("name"), F.lit(-_ANY).alias("low"), F.lit(_ANY).alias("high")))
    found = _best_rows(stripes, anchors.withColumn("windows", whole), f"{folder}/anchors", True, positives)
    found.write.parquet(f"{folder}/positives")
    found = spark.read.parquet(f"{folder}/positives").select(
        F.col("anchor").alias("anchor_id"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    floor = F.expr(f"-((-{farthest} * positive_score - pmod(-{farthest} * positive_score, 100)) div 100)")
    ceiling = F.expr(f"({nearest} * positive_score - pmod({nearest} * positive_score, 100)) div 100")
    windows = found.groupBy("anchor_id").agg(F.collect_list(F.struct(
        F.col("positive_id").alias("name"), floor.alias("low"), ceiling.alias("high"))).alias("windows"))
    asked = anchors.join(windows, F.col("id") == F.col("anchor_id")).drop("anchor_id")
    mined = _best_rows(stripes, asked, f"{folder}/windows", False, negatives)
    return mined.select(F.col("anchor").alias("anchor_id"), F.col("name").alias("positive_id"), "rank",
                        F.col("id").alias("negative_id"), F.col("score").alias("negative_score")).join(
        found, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
