"""Choosing the terms of the toxicity model takes memory in proportion to the texts."""

import tracemalloc

import numpy as np

from tendero.llm.toxicity import BITS, choose_terms


def _rows(texts: int, length: int) -> tuple[list[np.ndarray], np.ndarray]:
    rng = np.random.default_rng(3)
    toxic = (np.arange(texts) % 10 == 0).astype(np.int64)
    rows = [np.unique(rng.integers(0, 1 << BITS, length, dtype=np.uint32)) for _ in range(texts)]
    marked = [np.unique(np.append(r, np.uint32(77))) if t else r for r, t in zip(rows, toxic)]
    return marked, toxic


def test_chosen_terms_and_peak_memory():
    rows, toxic = _rows(1000, 150)
    held = sum(r.nbytes for r in rows)
    tracemalloc.start()
    chosen = choose_terms(rows, toxic)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert chosen.tolist() == [77]
    assert peak < 12 * held < 4 << BITS


def test_no_text_and_no_toxic_text():
    assert len(choose_terms([], np.zeros(0, np.int64))) == 0
    rows, toxic = _rows(50, 20)
    assert len(choose_terms(rows, np.zeros_like(toxic))) == 0
