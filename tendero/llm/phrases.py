"""Find collocations: phrases whose words occur together far more often than their parts suggest.

Each task counts the word runs of its texts in a trie: a shallow tree over the digits of the
first words' ids, whose leaves are hash containers that burst into a node when they grow.  When
the trie holds too many runs, its largest subtrees leave whole, as sorted runs.  All runs of one
range of prefixes meet in one partition, which merges them and keeps the frequent phrases.

Pairs are counted first.  A longer phrase is frequent only if all its pairs are, so a second pass
follows frequent pairs alone.  Its prefixes have three words, which spreads a very common pair.

A word's id is a 64-bit hash of its bytes; two different phrases are taken for one with a chance
of about 2**-64 per pair.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from tendero.llm.batches import small_batches
from tendero.llm.words import blocks, draws, mix
from tendero.session import run_dir

LONGEST = 5
BURST = 32_768               # entries of a hash container before it becomes a node
HELD = 800_000               # entries of a task's tries before subtrees leave
WORDS_PER_PARTITION = 2_000_000
SENT = 4_000_000             # frequent words or pairs sent to all tasks at most (8 bytes each)

_CUTS, _SPACES = b".,;:!?\n\v\f\r", b" \t"
_CUT, _APART = np.zeros(256, bool), np.zeros(256, bool)
_CUT[list(_CUTS)] = True
_APART[list(_CUTS + _SPACES)] = True
_VALUE = draws(11, 256)
_VALUE[ord("A"):ord("Z") + 1] = _VALUE[ord("a"):ord("z") + 1]
_VALUE[_APART] = 0
_BASE, _STEP = np.uint64(0xA0761D6478BD642F), np.uint64(0xE7037ED1A0B428DB)


def word_ids(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The id of each word in UTF-8 bytes and the number of the piece it stands in.

    Spaces and tabs part words; ``.,;:!?`` and line ends also part pieces.  A to Z count as a to z.
    """
    edge = np.diff(np.concatenate([[True], _APART[data], [True]]).astype(np.int8))
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    piece = np.cumsum(_CUT[data])[starts]
    data, lengths = data[starts[0]:], ends - starts
    powers = np.cumprod(np.full(int(lengths.max()) + 1, _BASE), dtype=np.uint64)
    place = np.arange(len(data)) - np.repeat(starts - starts[0], np.diff(np.append(starts - starts[0], len(data))))
    value = _VALUE[data] * powers[np.minimum(place, len(powers) - 1)]
    ids = mix(np.add.reduceat(value, starts - starts[0]) + lengths.astype(np.uint64))
    return np.maximum(ids, np.uint64(1)), piece


def prefix_ids(runs: np.ndarray, words: int) -> np.ndarray:
    """A number for the first ``words`` words of each run."""
    out = mix(runs[:, 0])
    for k in range(1, words):
        out = mix(out * _STEP + runs[:, k])
    return out


def _among(ids: np.ndarray, known: np.ndarray | None) -> np.ndarray:
    """Which ids are in the sorted array ``known``; all of them without one."""
    if known is None or not len(known):
        return np.full(len(ids), known is None)
    return known[np.minimum(np.searchsorted(known, ids), len(known) - 1)] == ids


def word_runs(text: str, span: int = LONGEST, words: np.ndarray | None = None,
              pairs: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """For each word that another follows in its piece: that word and the next ones, ``span`` at most.

    Rows are padded with 0.  With ``words`` or ``pairs`` (sorted ids of words, and of pairs by
    ``prefix_ids``) a run ends before any other word or pair.
    """
    held, joined, last = np.zeros(0, np.uint64), np.zeros(0, np.int64), 0
    for data in (*blocks(text), None):
        if data is not None:
            ids, piece = word_ids(data)
            piece = piece + last
            last += int(np.count_nonzero(_CUT[data]))
            ids = np.where(_among(ids, words), ids, np.uint64(0))
            held, joined = np.concatenate([held, ids]), np.concatenate([joined, piece])
        ready = len(held) if data is None else max(0, len(held) - span + 1)
        after = (joined[1:] == joined[:-1]) & (held[1:] != 0) & (held[:-1] != 0)
        if pairs is not None:
            after &= _among(prefix_ids(np.column_stack([held[:-1], held[1:]]), 2), pairs)
        runs, follows = np.zeros((ready, span), np.uint64), np.ones(ready, bool)
        runs[:, 0] = held[:ready]
        for k in range(1, span):
            there = max(0, min(ready, len(held) - k))
            follows = follows[:there] & after[k - 1:k - 1 + there]
            runs[:there, k] = np.where(follows, held[k:k + there], np.uint64(0))
        yield runs[runs[:, 1] != 0]
        held, joined = held[ready:], joined[ready:]


class RunTrie:
    """Counts of word runs under the hexadecimal digits of their prefix numbers."""

    def __init__(self, depth: int = 0):
        self.depth, self.size = depth, 0
        self.children: list[Counter | RunTrie] = [Counter() for _ in range(16)]

    def add(self, prefixes: np.ndarray, keys: list[bytes]) -> None:
        """Count ``keys`` (prefix number, then words), which ``prefixes`` puts in order."""
        digits = (prefixes >> np.uint64(60 - 4 * self.depth)) & np.uint64(15)
        edges = np.searchsorted(digits, np.arange(17, dtype=np.uint64)).tolist()
        for digit, (a, b) in enumerate(zip(edges, edges[1:])):
            if a == b:
                continue
            child = self.children[digit]
            self.size -= self._size(child)
            if isinstance(child, RunTrie):
                child.add(prefixes[a:b], keys[a:b])
            else:
                child.update(keys[a:b])
                if len(child) > BURST and self.depth < 8:
                    child = self.children[digit] = self._burst(child)
            self.size += self._size(child)

    @staticmethod
    def _size(child: Counter | RunTrie) -> int:
        return child.size if isinstance(child, RunTrie) else len(child)

    def _burst(self, container: Counter) -> RunTrie:
        node = RunTrie(self.depth + 1)
        byte, shift = divmod(4 * node.depth, 8)
        for key, count in container.items():
            node.children[key[byte] >> (4 - shift) & 15][key] = count
        node.size = len(container)
        return node

    def items(self) -> Iterator[tuple[bytes, int]]:
        """All runs with their counts, in order of their prefix numbers."""
        for child in self.children:
            yield from child.items() if isinstance(child, RunTrie) else sorted(child.items())

    def take(self, digit: int) -> list[tuple[bytes, int]]:
        """Remove one subtree and return its runs in order."""
        child = self.children[digit]
        self.children[digit], self.size = Counter(), self.size - self._size(child)
        return list(child.items()) if isinstance(child, RunTrie) else sorted(child.items())


def _planes(numbers: np.ndarray) -> bytes:
    """Unsigned 32-bit numbers, byte by byte, so that their zero bytes compress away."""
    return np.ascontiguousarray(numbers.astype("<u4").reshape(-1, 1).view(np.uint8).T).tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()


_RUN = ["part", "lang", "ids", "places", "counts"]


def _sorted_runs(lang: str, items: list[tuple[bytes, int]], parts: int, words: np.ndarray | None
                 ) -> pa.RecordBatch:
    """One row per partition that the subtree's runs belong to.

    Words are places in ``words``, the list that all tasks know, or else in the row's own ``ids``.
    """
    table = np.frombuffer(b"".join(key for key, _ in items), ">u8").reshape(len(items), -1).astype(np.uint64)
    counts = np.fromiter((n for _, n in items), np.int64, len(items))
    part = ((table[:, 0] >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
    rows = []
    for a, b in zip(edges, edges[1:]):
        runs = table[a:b, 1:].T
        if words is None:
            ids, places = np.unique(runs, return_inverse=True)
        else:
            ids, places = words[:0], np.where(runs == 0, 0, np.searchsorted(words, runs) + 1)
        rows.append((int(part[a]), lang, ids.tobytes(), _planes(places.ravel()), _planes(counts[a:b])))
    kinds = [pa.int64(), pa.string(), pa.binary(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=_RUN)


def _count_runs(span: int, words: np.ndarray | None, pairs: np.ndarray | None, parts: int):
    """Count runs of ``span`` words at most, and of at least as many as their prefix has."""
    prefix = min(span, 3)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries: dict[str, RunTrie] = {}

        def leave(most: int) -> Iterator[pa.RecordBatch]:
            """Let the largest subtrees go until at most ``most`` runs are held."""
            sizes = sorted(((t._size(c), lang, digit) for lang, t in tries.items()
                            for digit, c in enumerate(t.children)), reverse=True)
            held = sum(t.size for t in tries.values())
            for size, lang, digit in sizes:
                if held <= most or not size:
                    return
                yield _sorted_runs(lang, tries[lang].take(digit), parts, words)
                held -= size

        for batch in batches:
            texts: dict[str, list[str]] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                texts.setdefault(lang, []).append(text)
            for lang, group in texts.items():
                trie = tries.setdefault(lang, RunTrie())
                for runs in word_runs("\n".join(group), span, words, pairs):
                    runs = runs[runs[:, prefix - 1] != 0]
                    prefixes = prefix_ids(runs, prefix)
                    order = np.argsort(prefixes)
                    keys = np.column_stack([prefixes, runs])[order].astype(">u8")
                    trie.add(prefixes[order], keys.view(f"V{8 * span + 8}").ravel().tolist())
                    if sum(t.size for t in tries.values()) > HELD:
                        yield from leave(HELD // 2)
        yield from leave(0)
    return run


def _merge_runs(span: int, words: np.ndarray | None, least: int):
    """Add up the runs of one partition and return every phrase that is frequent."""
    def run(table: pa.Table) -> pa.Table:
        found: list[tuple[str, np.ndarray, np.ndarray]] = []
        for lang in table.column("lang").unique().to_pylist():
            parts, counts = [], []
            for row in table.filter(pa.compute.equal(table["lang"], lang)).to_pylist():
                ids = np.frombuffer(row["ids"], np.uint64) if words is None else np.append(np.uint64(0), words)
                parts.append(ids[_from_planes(row["places"]).reshape(span, -1)])
                counts.append(_from_planes(row["counts"]).astype(np.int64))
            runs, count = np.concatenate(parts, axis=1), np.concatenate(counts)
            for k in range(min(span, 3), span + 1):
                there = runs[k - 1] != 0
                runs, count = runs[:, there], count[there]
                _, first, group = np.unique(prefix_ids(runs.T, k), return_index=True, return_inverse=True)
                total = np.zeros(len(first), np.int64)
                np.add.at(total, group, count)
                enough = total >= least
                found.append((lang, runs[:k, first[enough]].T.astype(np.int64), total[enough]))
                runs, count = runs[:, enough[group]], count[enough[group]]
        lists = [pa.ListArray.from_arrays(np.arange(len(w) + 1, dtype=np.int32) * w.shape[1], w.ravel())
                 for _, w, _ in found]
        return pa.table({
            "lang": pa.array([lang for lang, w, _ in found for _ in range(len(w))], pa.string()),
            "words": pa.chunked_array(lists, pa.list_(pa.int64())),
            "n": pa.array(np.concatenate([np.zeros(0, np.int64), *(n for _, _, n in found)]))})
    return run


def _word_id_column(word: Column) -> Column:
    def run(words: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in words:
            data = np.frombuffer("\n".join(batch.to_pylist()).encode("utf-8"), np.uint8)
            yield pa.array(word_ids(data)[0].astype(np.int64))
    return F.arrow_udf(run, "bigint", F.ArrowUDFType.SCALAR_ITER)(word)


def _word_counts(texts: DataFrame) -> DataFrame:
    """How often each word occurs per language; spellings are folded after counting."""
    words = texts.select("lang", F.explode(F.split("text", r"[ \t.,;:!?\n\x0B\f\r]+")).alias("word"))
    counted = words.where("word != ''").groupBy("lang", "word").agg(F.count("*").alias("n"))
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return counted.groupBy("lang", F.translate("word", capitals, capitals.lower()).alias("word")).agg(
        F.sum("n").alias("n"))


def _known(rows: DataFrame, columns: list[str]) -> np.ndarray | None:
    """Sorted ids of all rows' words or pairs, or None if there are too many to send to all tasks."""
    found = rows.select(*columns).distinct().limit(SENT + 1).toPandas().to_numpy(np.int64).astype(np.uint64)
    if len(found) > SENT:
        return None
    return np.unique(found[:, 0] if len(columns) == 1 else prefix_ids(found, len(columns)))


def count_phrases(texts: DataFrame, words: DataFrame, total: int, least: int, folder: str) -> DataFrame:
    """Phrases of two to five words found at least ``least`` times: ``lang``, ``words``, ``n``.

    ``words`` holds the frequent words (``id``) of ``total`` word occurrences.  The result is
    stored in ``folder``.
    """
    parts, known, pairs = 1 + total // WORDS_PER_PARTITION, _known(words, ["id"]), None
    for span in (2, LONGEST):
        runs = texts.mapInArrow(_count_runs(span, known, pairs, parts),
                                "part bigint, lang string, ids binary, places binary, counts binary")
        runs.groupBy("part").applyInArrow(
            _merge_runs(span, known, least), "lang string, words array<bigint>, n bigint").write.parquet(
            f"{folder}/span={span}")
        counted = texts.sparkSession.read.parquet(f"{folder}/span={span}")
        if span == 2:
            pairs = _known(counted.select(F.col("words")[0].alias("a"), F.col("words")[1].alias("b")), ["a", "b"])
    return texts.sparkSession.read.parquet(folder).drop("span")


def _without_absorbed(phrases: DataFrame, share: int) -> DataFrame:
    """Leave out phrases that nearly always stand inside one longer phrase."""
    parts = F.expr("""flatten(transform(sequence(2, greatest(2, size(words) - 1)), k ->
        transform(sequence(1, size(words) - k + 1), i -> slice(words, i, k))))""")
    longer = phrases.where("size(words) > 2").select("lang", F.explode(parts).alias("words"), "n").groupBy(
        "lang", "words").agg(F.max("n").alias("_longer"))
    return phrases.join(longer, ["lang", "words"], "left").where(
        f"_longer IS NULL OR 100 * _longer < {share} * n").drop("_longer")


def mine_phrases(docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang", least: int = 100,
                 absorbed: int = 100, keep: int = 2000) -> DataFrame:
    """The ``keep`` strongest collocations of each language.

    A phrase has two to five words of one piece and occurs at least ``least`` times (``a``).  Cut
    in two, with parts that occur ``l`` and ``r`` times among ``n`` words, it scores
    ``floor(1000 * a * n / (l * r))``; its lowest-scoring cut counts.  A phrase goes when a longer
    one that holds it occurs ``absorbed`` percent as often or more.  Returns ``lang``, ``rank``,
    ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``; ties rank by ``a``, then by the phrase.

    Null texts count as empty and a null language as ``und``.  Repeated rows count each time.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "phrases")
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(text_col, F.lit("")).alias("text"))
    _word_counts(texts).write.parquet(f"{folder}/words")
    counted = spark.read.parquet(f"{folder}/words")
    totals = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    words = counted.where(F.col("n") >= least).withColumn("id", _word_id_column(F.col("word")))
    words.write.parquet(f"{folder}/frequent")
    words = spark.read.parquet(f"{folder}/frequent")
    total = counted.agg(F.sum("n")).first()[0] or 0
    with small_batches(spark):
        phrases = count_phrases(texts, words, total, least, f"{folder}/phrases")

    counts = phrases.unionByName(words.select("lang", F.array("id").alias("words"), "n"))
    left, right = (counts.select("lang", F.col("words").alias(side), F.col("n").alias(n))
                   for side, n in (("_left", "l"), ("_right", "r")))
    cuts = phrases.withColumn("k", F.explode(F.expr("sequence(1, size(words) - 1)"))).withColumn(
        "_left", F.expr("slice(words, 1, k)")).withColumn("_right", F.expr("slice(words, k + 1, size(words) - k)"))
    scored = cuts.join(left, ["lang", "_left"]).join(right, ["lang", "_right"]).join(
        F.broadcast(totals) if totals.count() < 10_000 else totals, "lang").withColumn("score", F.expr(
            "1000 * cast(n AS decimal(18, 0)) * cast(total AS decimal(18, 0))"
            " div (cast(l AS decimal(18, 0)) * cast(r AS decimal(18, 0)))"))
    best = scored.groupBy("lang", "words", "n", "total").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    spelled = _without_absorbed(best, absorbed).select("*", F.posexplode("words").alias("at", "id")).join(
        words.select("lang", "id", "word"), ["lang", "id"]).groupBy("lang", "words", "n", "total", "cut").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ")
        .alias("phrase"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("n"), "phrase")
    return spelled.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep).select(
        "lang", "rank", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")
