"""Packing documents: whole texts come back, no sequence overflows, few sequences are used."""

import os
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from tendero.llm.packing import _best_fit, cut_documents, fill_sequences, pack_documents, pack_pieces


def _ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _fewest(sizes: tuple[int, ...], length: int) -> int:
    """Exact number of sequences, by trying every set that can share one with the first piece."""
    if not sizes:
        return 0
    first, rest = sizes[0], sizes[1:]
    best = len(sizes)
    for k in range(len(rest) + 1):
        for others in combinations(range(len(rest)), k):
            if first + sum(rest[i] for i in others) <= length:
                left = tuple(s for i, s in enumerate(rest) if i not in others)
                best = min(best, 1 + _fewest(left, length))
    return best


def test_near_the_exact_minimum_on_small_cases():
    rng = np.random.default_rng(5)
    used, exact = 0, 0
    for _ in range(60):
        sizes = rng.integers(1, 21, 8)
        place = fill_sequences(sizes, 24)
        assert np.bincount(place, weights=sizes).max() <= 24
        assert sorted(set(place.tolist())) == list(range(place.max() + 1))
        used += place.max() + 1
        exact += _fewest(tuple(sizes.tolist()), 24)
    assert exact <= used <= exact * 1.02


def test_exchanges_empty_a_sequence_that_best_fit_leaves():
    better = 0
    rng = np.random.default_rng(1)
    for _ in range(300):
        sizes = rng.integers(10, 50, 30)
        better += _best_fit(sizes, 100).max() > fill_sequences(sizes, 100).max()
    assert better > 0


def test_pieces_hold_whole_documents_without_gaps(spark):
    texts = ["", None, "one word", "one word", "a" * 9000, "mixed Ünïcödé 中文 <|endoftext|> text\n\n " * 700,
             " ".join(str(i) for i in range(3000))]
    texts = texts * 3
    docs = spark.createDataFrame([(i if i != 2 else None, t, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, length string")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    whole, sequences = defaultdict(list), defaultdict(list)
    for row in sorted(pack_documents(docs, _ranks()).collect(), key=lambda r: r.piece):
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        assert len(ids) == row.length <= 1024 and row.start == len(whole[row.doc_id])
        assert row.length == 1024 or row.piece == 0
        whole[row.doc_id] += ids
        sequences[row.sequence_id].append((row.offset, row.length))
    assert whole == {i if i != 2 else None: tokenizer.encode(t or "", add_special_tokens=False).ids + [2]
                     for i, t in enumerate(texts)}
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024


def test_left_overs_of_many_blocks_are_packed_again(spark):
    rng = np.random.default_rng(2)
    sizes = [int(s) for s in rng.integers(1, 101, 3000)]
    pieces = spark.createDataFrame([(i % 7, s) for i, s in enumerate(sizes)], "name int, length long")
    rows = pack_pieces(pieces, length=100, block=100).collect()
    fill = defaultdict(int)
    for row in rows:
        fill[row.sequence_id] += row.length
    assert sorted(r.length for r in rows) == sorted(sizes)
    assert max(fill.values()) <= 100 and len(fill) <= 1.06 * sum(sizes) / 100


@pytest.mark.parametrize("columns", ["doc_id long, text string", "doc_id string, text string, piece int"])
def test_no_document_gives_no_piece(spark, columns):
    docs = spark.createDataFrame([], columns)
    assert pack_documents(docs, _ranks()).count() == 0
    assert cut_documents(docs, _ranks()).columns == ["doc_id", "piece", "start", "length", "token_ids"]
