"""Remove lines that many documents repeat, with an index that can forget documents again.

``LineIndex`` keeps which document holds which line as rows that are only ever appended, one
folder per change, so reference counts are exact and adding or removing documents is a small
write.  The lines held by enough documents form a small table of their own and also stand in
cuckoo filters, one per shard of the line hashes.  Filters travel to the lines of a document batch and let only (probably)
repeated lines go on to the exact counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from tendero.llm.cuckoo import CuckooFilter

_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}
SPREAD = 8


def line_key(line: str, least: int) -> bytes | None:
    """A 128-bit hash of the line without outer ASCII white space and with A-Z lower-cased.

    None if fewer than ``least`` code points are left.
    """
    line = line.strip(" \t\n\r\x0b\x0c")
    if len(line) < least:
        return None
    return xxhash.xxh3_128_digest(line.translate(_LOWER).encode("utf-8", "surrogatepass"))


def _held(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = {line_key(line, least) for line in (text.as_py() or "").split("\n")} - {None}
                keys += found
                ids += [doc] * len(found)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(keys, pa.binary())],
                                             names=["doc", "key"])

    return run


def _hashes(keys: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(keys.to_pylist()), np.uint64)[::2]


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bring one shard's filter up to date from its old state and its changed lines."""
    rows = pa.Table.from_batches(list(batches))
    step = rows.column("step").to_numpy()
    hashes = _hashes(rows.column("key").filter(pa.array(step > 0)).combine_chunks())
    step, old = step[step > 0], [x.as_py() for x in rows.column("filter") if x.is_valid]
    added, removed = np.unique(hashes[step == 2]), np.unique(hashes[step == 1])
    state = CuckooFilter(data=old[0]) if old else CuckooFilter(int(1.5 * len(added)) + 64)
    state.remove(removed)
    while not state.add(added):
        if old:
            raise ValueError("a shard outgrew its filter")
        state = CuckooFilter(2 * state.table.size)
    yield pa.RecordBatch.from_arrays(
        [pa.array([rows.column("shard")[0].as_py()], pa.int32()), pa.array([state.to_bytes()]),
         pa.array([state.table.size], pa.int64())], names=["shard", "filter", "room"])


def _probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Let through the lines whose shard's filter holds them; filters arrive before lines."""
    shard, state = None, None
    for batch in batches:
        shards, keys = batch.column("shard").to_numpy(), batch.column("key")
        filters = np.flatnonzero(keys.is_null().to_numpy(zero_copy_only=False))
        for start, end in zip(np.append([0], filters), np.append(filters, len(shards))):
            if start < end and not keys[int(start)].is_valid:
                shard = shards[start]
                state = CuckooFilter(data=batch.column("filter")[int(start)].as_py())
                start += 1
            part = batch.slice(start, end - start)
            if part.num_rows and shard is not None:
                known = (shards[start:end] == shard) & state.contains(_hashes(part.column("key")))
                yield part.filter(pa.array(known)).select(["doc", "key"])


def _rewrite(least: int):
    def run(texts: pa.Array, drops: pa.Array) -> pa.Array:
        kept_texts, totals, gone = [], [], []
        for text, drop in zip(texts, drops):
            lines, drop = (text.as_py() or "").split("\n"), set(drop.as_py() or ())
            kept = [x for x in lines if line_key(x, least) not in drop] if drop else lines
            kept_texts.append("\n".join(kept))
            totals.append(len(lines))
            gone.append(len(lines) - len(kept))
        return pa.StructArray.from_arrays(
            [pa.array(kept_texts, pa.string()), pa.array(totals, pa.int64()), pa.array(gone, pa.int64())],
            names=["text", "n_lines", "n_dropped"])

    return run


class LineIndex:
    """The lines of a changing collection of documents, kept under ``folder``.

    A line counts if it has at least ``least`` code points after ``line_key``'s stripping.  It is
    repeated once ``copies`` documents hold it.  Adding a document twice means removing it twice.
    An index that ``folder`` holds already goes on from its last whole change; open it with the same
    ``least`` and ``copies``.  ``shards`` counts for a new index only.  By default there is one for
    every two million lines of the first documents, and at least 64.
    """

    def __init__(self, spark: SparkSession, folder: str, *, least: int = 20, copies: int = 3,
                 shards: int | None = None):
        self.spark, self.folder = spark, folder
        self.least, self.copies = least, copies
        self.changes, self.shards = self._last_change() or (0, shards)

    def _last_change(self) -> tuple[int, int] | None:
        """Number of whole changes and of shards; filters are the last that a change writes."""
        try:
            files = self.spark.read.schema("shard int").option("recursiveFileLookup", True).parquet(
                f"{self.folder}/filters").inputFiles()
        except AnalysisException:
            return None
        found = [re.search(r"/filters/(\d+)-of-(\d+)-shards/[^/]*$", f) for f in files]
        return max(((int(m[1]) + 1, int(m[2])) for m in found if m), default=None)

    def add(self, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> None:
        """Count the lines of ``docs``.  Rows without an id are left out."""
        self._change(docs.select(F.col(id_col), F.col(text_col)), 1)

    def remove(self, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> None:
        """Take the lines of ``docs``, given with the texts they were added with, back out."""
        self._change(docs.select(F.col(id_col), F.col(text_col)), -1)

    def _held(self, docs: DataFrame) -> DataFrame:
        return docs.mapInArrow(_held(self.least), "doc long, key binary").where("doc IS NOT NULL")

    def _shard(self):
        return F.pmod(F.xxhash64("key"), F.lit(self.shards)).cast("int").alias("shard")

    def _references(self) -> DataFrame:
        paths = [f"{self.folder}/references/{n}" for n in range(self.changes)]
        return self.spark.read.schema("doc long, key binary, held int, change int").parquet(*paths)

    def _filter_path(self, number: int) -> str:
        return f"{self.folder}/filters/{number}-of-{self.shards}-shards"

    def _filters(self, number: int) -> DataFrame:
        return self.spark.read.schema("shard int, filter binary, room long").parquet(self._filter_path(number))

    def repeated(self) -> DataFrame:
        """The repeated lines: ``key``, ``holders`` (documents) and ``keeper`` (largest holder)."""
        return self._repeated(self.changes - 1)

    def _repeated(self, number: int) -> DataFrame:
        return self.spark.read.schema("key binary, holders long, keeper long").parquet(
            f"{self.folder}/repeated/{number}")

    def _count_repeated(self, number: int) -> None:
        """Store the repeated lines after this change; only lines that it touches are counted again."""
        rows, touched = self._references(), None
        if number:
            touched = rows.where(F.col("change") == number).select("key").distinct()
            rows = rows.join(touched, "key")
        counted = rows.groupBy("key", "doc").agg(F.sum("held").alias("held")).where("held > 0").groupBy("key").agg(
            F.count("*").alias("holders"), F.max("doc").alias("keeper")).where(F.col("holders") >= self.copies)
        if number:
            counted = counted.union(self._repeated(number - 1).join(touched, "key", "left_anti"))
        counted.write.mode("overwrite").parquet(f"{self.folder}/repeated/{number}")

    def _change(self, docs: DataFrame, held: int) -> None:
        number = self.changes
        self._held(docs).select("doc", "key", F.lit(held).alias("held"),
                                F.lit(number).alias("change")).write.mode("overwrite").parquet(
            f"{self.folder}/references/{number}")
        self.changes += 1
        if not self.shards:
            self.shards = max(64, self._references().count() // 2_000_000)
        self._count_repeated(number)
        now = self.repeated().select("key")
        steps = now.withColumn("step", F.lit(2))
        if number:
            past = self._repeated(number - 1).select("key")
            steps = now.join(past, "key", "left_anti").withColumn("step", F.lit(2)).union(
                past.join(now, "key", "left_anti").withColumn("step", F.lit(1)))
        steps = steps.select(self._shard(), "step", "key", F.lit(None).cast("binary").alias("filter"))
        if number:
            steps = self._with_old_filters(steps, number)
        steps.groupBy("shard").applyInArrow(_build, "shard int, filter binary, room long") \
            .write.mode("overwrite").parquet(self._filter_path(number))

    def _with_old_filters(self, steps: DataFrame, number: int) -> DataFrame:
        """Add the old filters; a shard that outgrows its own is built anew from the counts."""
        old = self._filters(number - 1)
        shard = self._shard()
        totals = self.repeated().groupBy(shard).agg(F.count("*").alias("lines"))
        fits = old.join(totals, "shard", "left").withColumn(
            "fits", F.coalesce("lines", F.lit(0)) <= 0.85 * F.col("room")).select("shard", "fits")
        kept = steps.join(fits.where("fits"), "shard", "left_semi")
        anew = self.repeated().select(shard, F.lit(2).alias("step"), "key",
                                      F.lit(None).cast("binary").alias("filter")).join(
            fits.where("fits"), "shard", "left_anti")
        same = old.join(fits.where("fits"), "shard", "left_semi").select(
            "shard", F.lit(0).alias("step"), F.lit(None).cast("binary").alias("key"), "filter")
        return kept.union(anew).union(same)

    def clean(self, docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
              carry: list[str] = []) -> DataFrame:
        """The texts of ``docs`` without repeated lines, which stay in their largest holder only.

        Returns the id, ``text``, ``n_lines`` (before), ``n_dropped`` and the columns ``carry``, one
        row per input row.
        A null text is one empty line.  Rows without an id keep all their lines.
        """
        more = F.struct(*carry) if carry else F.lit(None).cast("int")
        docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                           more.alias("more"))
        spread = F.pmod("doc", F.lit(SPREAD)).cast("int").alias("spread")
        lines = self._held(docs.select("id", "text")).select("doc", "key", self._shard(), spread,
                                        F.lit(None).cast("binary").alias("filter"))
        filters = self._filters(self.changes - 1).select(
            F.lit(None).cast("long").alias("doc"), F.lit(None).cast("binary").alias("key"), "shard",
            F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("spread"), "filter")
        likely = lines.union(filters).repartition("shard", "spread").sortWithinPartitions(
            "shard", "spread", F.col("key").isNotNull()).mapInArrow(_probe, "doc long, key binary")
        drops = likely.join(self.repeated(), "key").where("doc <> keeper").groupBy("doc").agg(
            F.collect_set("key").alias("drop"))
        rewritten = F.arrow_udf(_rewrite(self.least), "text string, n_lines long, n_dropped long",
                                F.ArrowUDFType.SCALAR)("text", "drop")
        return docs.join(drops, docs.id == drops.doc, "left").select(
            F.col("id").alias(id_col), rewritten.alias("new"), "more").select(
            id_col, "new.*", *[F.col("more")[c].alias(c) for c in carry])
