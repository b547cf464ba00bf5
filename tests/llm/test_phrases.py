"""Phrases and their scores equal those of plain counting."""

import random
import re
from collections import Counter

import numpy as np

from tendero.llm import phrases
from tendero.llm.phrases import RunTrie, mine_phrases

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _plain(rows, least: int, keep: int):
    counts: dict[str, Counter] = {}
    for lang, text in rows:
        count = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(FOLD)):
            words = [w for w in re.split("[ \t]+", piece) if w]
            for k in range(1, 6):
                count.update(zip(*[words[i:] for i in range(k)]))
    out = []
    for lang, count in counts.items():
        n = sum(v for k, v in count.items() if len(k) == 1)
        candidates = [w for w, v in count.items() if v >= least and len(w) > 1]
        absorbed = {w[i:i + k] for w in candidates for k in range(2, len(w)) for i in range(len(w) - k + 1)
                    if count[w] >= count[w[i:i + k]]}
        rows = []
        for w in set(candidates) - absorbed:
            score, k = min((1000 * count[w] * n // (count[w[:k]] * count[w[k:]]), k) for k in range(1, len(w)))
            rows.append((-score, -count[w], " ".join(w).encode(), count[w[:k]], count[w[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, n, -s)
                for i, (s, a, p, left, right) in enumerate(sorted(rows)[:keep])]
    return sorted(out)


def _rows():
    draw = random.Random(3)
    words = ["New", "YORK", "city", "é", "É", "of", "the", " ", "x\x1cy", "state"]
    rows = [(draw.choice(["en", "fr", None]),
             "".join(draw.choice(words) + draw.choice([" ", " ", "  ", "\t", ", ", "\n", ".", "\v"]) for _ in range(40)))
            for _ in range(150)]
    return rows + [("en", None), ("en", ""), ("de", "..."), ("en", "the end of the line " * 60)] + rows[:30]


def test_equals_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(phrases, "WORDS_PER_PARTITION", 700)      # several partitions
    docs = spark.createDataFrame([(*r, "x", 1) for r in _rows()], "lang string, text string, word string, n int")
    found = mine_phrases(docs.repartition(3), least=5, keep=50)
    assert sorted(map(tuple, found.collect())) == _plain(_rows(), 5, 50)


def test_counting_without_lists_of_frequent_words_and_pairs(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SENT", 3)
    docs = spark.createDataFrame(_rows(), "lang string, text string")
    assert sorted(map(tuple, mine_phrases(docs, least=8).collect())) == _plain(_rows(), 8, 2000)


def test_no_document(spark):
    assert mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_a_text_longer_than_a_block_keeps_its_phrases():
    text = "a b c d e f " * 200_000
    runs = np.concatenate(list(phrases.word_runs(text)))
    assert len(runs) == 1_200_000 - 1
    assert len(np.unique(runs[:-4], axis=0)) == 6


def test_trie_bursts_and_gives_subtrees_in_order(monkeypatch):
    monkeypatch.setattr(phrases, "BURST", 20)
    prefixes = np.sort(np.random.default_rng(1).integers(0, 1 << 64, 3000, dtype=np.uint64))
    prefixes[100:200] = prefixes[100]
    keys = [int(p).to_bytes(8, "big") + bytes([i % 3]) * 40 for i, p in enumerate(prefixes)]
    trie = RunTrie()
    for part in (slice(0, 1500), slice(1500, None), slice(0, 1500)):
        trie.add(prefixes[part], keys[part])
    want = Counter(keys[:1500] * 2 + keys[1500:])
    assert trie.size == len(want) and any(isinstance(c, RunTrie) for c in trie.children)
    taken = [item for digit in range(16) for item in trie.take(digit)]
    assert taken == sorted(want.items()) and trie.size == 0
