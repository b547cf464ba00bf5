"""Score texts for toxicity with a factorization machine over hashed terms.

A text's terms are its distinct words and the first ``STEM`` bytes of each (so that endings
don't hide a word), hashed into ``2 ** BITS`` places.  Beside a weight per term the model has a
short vector per term, whose products weigh every pair of terms in the text: an insult beside
the mention of a group can count for more than both do alone.  Terms are chosen for what they tell
alone and for what they tell in pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tendero.llm.words import draws, word_hashes

BITS, STEM, RANK = 22, 5, 8
CHOSEN, PAIRED = 2000, 1000


def text_terms(text: str | None) -> np.ndarray:
    """The distinct places of a text's words and stems."""
    stems = word_hashes(text, prefix=STEM) ^ np.uint64(0x5851F42D4C957F2D)
    return np.unique(np.concatenate([word_hashes(text), stems]) >> np.uint64(64 - BITS)).astype(np.uint32)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the chosen terms; all other terms count nothing."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, terms: np.ndarray) -> float:
        """Probability that a text with these terms is toxic."""
        at = np.searchsorted(self.terms, terms)
        at = at[self.terms[np.minimum(at, len(self.terms) - 1)] == terms] if len(self.terms) else at[:0]
        v = self.vectors[at]
        pairs = 0.5 * ((v.sum(0) ** 2).sum() - (v ** 2).sum())
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[at].sum() + pairs, -30, 30))))


def _surety(bad: np.ndarray, both: np.ndarray, n_bad: int, n: int) -> np.ndarray:
    """How many standard deviations apart the shares in toxic and in other texts are."""
    share, clean = both / n, max(1, n - n_bad)
    spread = np.sqrt(np.maximum(share * (1 - share), 1 / n) * (1 / n_bad + 1 / clean))
    return np.abs(bad / n_bad - (both - bad) / clean) / spread


def _present(rows: list[np.ndarray], terms: np.ndarray) -> np.ndarray:
    out = np.zeros((len(rows), len(terms)), bool)
    for i, row in enumerate(rows):
        out[i] = np.isin(terms, row, assume_unique=True)
    return out


def _telling_pairs(rows: list[np.ndarray], toxic: np.ndarray, terms: np.ndarray, alone: np.ndarray) -> np.ndarray:
    """Members of pairs that tell toxic texts far more surely than either member does alone."""
    bad, both = np.zeros((2, len(terms), len(terms)), np.float32)
    for i in range(0, len(rows), 500):
        x = _present(rows[i:i + 500], terms).astype(np.float32)
        both += x.T @ x
        x = x[toxic[i:i + 500] == 1]
        bad += x.T @ x
    found = np.zeros(len(terms), bool)
    for i in range(len(terms)):
        sure = _surety(bad[i], both[i], max(1, toxic.sum()), max(1, len(toxic)))
        tells = (sure >= 8) & (sure >= 1.5 * np.maximum(alone[i], alone)) & (both[i] >= 5)
        found |= tells
    return terms[found]


def choose_terms(rows: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """The terms whose share differs most surely between toxic and other texts, alone or in pairs.

    Pairs are sought among the ``PAIRED`` terms that most nearly half of the texts have.
    Only terms that occur are counted, so memory follows the texts, not the number of places.
    """
    places = np.concatenate([np.zeros(0, np.uint32), *rows])
    bad_places, bad_counts = np.unique(
        places[np.repeat(toxic == 1, [len(r) for r in rows])], return_counts=True)
    terms, both = np.unique(places, return_counts=True)
    del places
    bad = np.zeros(len(terms), np.int64)
    bad[np.searchsorted(terms, bad_places)] = bad_counts
    terms, both, bad = terms[both >= 5], both[both >= 5], bad[both >= 5]
    n_bad, n = max(1, toxic.sum()), max(1, len(toxic))
    surety = _surety(bad, both, n_bad, n)
    best = np.argsort(-surety, kind="stable")[:CHOSEN]
    varied = np.sort(np.argsort(-both * (n - both), kind="stable")[:PAIRED])
    pairs = _telling_pairs(rows, toxic, terms[varied], surety[varied])
    return np.union1d(terms[best[surety[best] >= 5]], pairs)


def train(rows: list[np.ndarray], toxic: np.ndarray, epochs: int = 40) -> ToxicityModel:
    """Fit the machine to the terms and labels (0 or 1) of texts by Adam on the log loss.

    Few texts are gone through more often than ``epochs`` times, for at least 1,500 steps.
    """
    terms = choose_terms(rows, toxic)
    x = _present(rows, terms)
    epochs = max(epochs, 1500 // max(1, -(-len(rows) // 256)))
    start = (draws(7, len(terms) * RANK).reshape(-1, RANK) / 2.0 ** 64 - 0.5) * 0.1
    state = [np.full(1, -2.0), np.zeros(len(terms)), start]
    first, second = [np.zeros_like(p) for p in state], [np.zeros_like(p) for p in state]
    order, step = np.argsort(draws(8, len(rows))), 0
    for _ in range(epochs):
        for i in range(0, len(rows), 256):
            part = order[i:i + 256]
            bias, w, v = state
            xb = x[part].astype(np.float32)
            sums = xb @ v
            z = bias + xb @ w + 0.5 * ((sums ** 2).sum(1) - (xb @ v ** 2).sum(1))
            off = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - toxic[part]) / len(part)
            grads = [off.sum(keepdims=True), xb.T @ off + 1e-4 * w,
                     xb.T @ (off[:, None] * sums) - v * (xb.T @ off)[:, None] + 1e-3 * v]
            step += 1
            for p, g, m, s in zip(state, grads, first, second):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return ToxicityModel(terms, float(state[0][0]), state[1], state[2])


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms = [text_terms(text.as_py()).tobytes() for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(terms, pa.binary())],
                                         names=["toxic", "terms"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id",
                 text_col: str = "text", label_col: str = "toxic",
                 sample: int = 12_000) -> ToxicityModel:
    """Learn from the labelled rows of ``labels`` (``id_col``, ``label_col`` 0 or 1).

    At most ``sample`` labelled rows are used, picked by a hash of their id; rows with a null id
    or label are left out.  Without a labelled row every text scores the same low value.
    """
    picked = labels.select(F.col(id_col).alias("picked"), F.col(label_col).cast("int").alias("toxic")) \
        .where("picked IS NOT NULL AND toxic IN (0, 1)").orderBy(F.xxhash64("picked"), "picked", "toxic") \
        .limit(sample)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(picked), F.col("id") == F.col("picked")).select("id", "toxic", "text")
    found = rows.select("toxic", "text").mapInArrow(_terms, "toxic int, terms binary").toPandas()
    found = found.sort_values(["terms", "toxic"])
    return train([np.frombuffer(t, np.uint32) for t in found.terms], found.toxic.to_numpy(np.int64))


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, text_col: str = "text",
                   score_col: str = "toxicity") -> DataFrame:
    """Add ``score_col``: the probability from 0 to 1 that the whole text is toxic.

    Null and empty texts get the score of a text without known terms.  An existing column of
    that name is replaced.
    """
    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([model.score(text_terms(t.as_py())) for t in batch], pa.float64())

    return docs.withColumn(score_col, F.arrow_udf(run, "double", F.ArrowUDFType.SCALAR_ITER)(text_col))
