"""Tell a text's language from how likely its words are under per-language word pieces.

The pieces come from a public vocabulary and are the same for every language; only their
probabilities differ.  A word may be cut into pieces in many ways, and its probability is the sum
over all of them, computed from left to right (the forward algorithm).  Training starts from the
substring counts of each language and improves them by expectation maximisation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window, functions as F

REMEMBERED = 300_000
_GROUP_CELLS = 400_000
_BASE = np.uint64(0x9E3779B97F4A7C15)


def read_pieces(model_path: str) -> tuple[np.ndarray, int]:
    """Sorted hashes of the vocabulary's pieces, and the length of the longest."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    known = [model.id_to_piece(i) for i in range(model.vocab_size())
             if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return np.unique(np.array([_hash(p) for p in known], np.uint64)), max(map(len, known))


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _hash(piece: str) -> np.uint64:
    value = np.zeros(1, np.uint64)
    for code in _codes(piece):
        value = (value + np.uint64(code + 1)) * _BASE
    return value[0]


def _groups(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Words of similar length as rows of character codes, padded with 0: places, codes, lengths."""
    length = np.array([len(w) + 1 for w in words])
    order = np.argsort(length, kind="stable")
    at = 0
    while at < len(order):
        end = at + 1
        while end < len(order) and length[order[end]] <= length[order[at]] * 1.25 + 1 \
                and (end - at) * length[order[end]] < _GROUP_CELLS:
            end = min(len(order), end + max(1, (end - at) // 8))
        part = order[at:end]
        sizes = length[part]
        codes = np.zeros((len(part), int(sizes.max())), np.uint32)
        codes[np.arange(codes.shape[1]) < sizes[:, None]] = _codes("".join("▁" + words[i] for i in part))
        yield part, codes, sizes
        at = end


@dataclass(frozen=True)
class LanguageModel:
    """``chance[piece, language]``; the last two rows are an unknown character and no piece."""

    languages: list[str]
    pieces: np.ndarray
    chance: np.ndarray
    longest: int

    def _cuts(self, codes: np.ndarray) -> list[np.ndarray]:
        """For each length, the row of ``chance`` for the substring that starts at each place."""
        found, value = [], np.zeros(codes.shape, np.uint64)
        for size in range(1, min(self.longest, codes.shape[1]) + 1):
            width = codes.shape[1] - size + 1
            value = (value[:, :width] + codes[:, size - 1:].astype(np.uint64) + np.uint64(1)) * _BASE
            at = np.minimum(np.searchsorted(self.pieces, value.ravel()), len(self.pieces) - 1)
            missing = len(self.pieces) + (size > 1)
            found.append(np.where(self.pieces[at] == value.ravel(), at, missing).reshape(value.shape))
        return found

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log probability of each word (row) in each language (column)."""
        out = np.zeros((len(words), len(self.languages)))
        for part, codes, sizes in _groups(words):
            cuts = self._cuts(codes)
            past, scale = [np.ones((len(part), len(self.languages)))], np.zeros(len(part))
            for end in range(1, codes.shape[1] + 1):
                now = sum(past[-size] * self.chance[cuts[size - 1][:, end - size]]
                          for size in range(1, min(end, self.longest) + 1))
                past = [*past[-self.longest:], now]
                if end % 16 == 0:
                    top = np.maximum(now.max(1), 1e-300)
                    past, scale = [p / top[:, None] for p in past], scale + np.log(top)
                    now = past[-1]
                done = sizes == end
                if done.any():
                    out[part[done]] = np.log(np.maximum(now[done], 1e-300)) + scale[done, None]
        return out

    def improved(self, words: list[str], counts: np.ndarray) -> LanguageModel:
        """One round of expectation maximisation; ``counts[word, language]``."""
        total = np.zeros_like(self.chance)
        for part, codes, sizes in _groups(words):
            cuts, width = self._cuts(codes), codes.shape[1]
            front = np.zeros((width + 1, len(part), len(self.languages)))
            back = np.zeros_like(front)
            front[0] = 1
            back[sizes, np.arange(len(part))] = 1
            for end in range(1, width + 1):
                for size in range(1, min(end, self.longest) + 1):
                    front[end] += front[end - size] * self.chance[cuts[size - 1][:, end - size]]
            for start in range(width - 1, -1, -1):
                for size in range(1, min(width - start, self.longest) + 1):
                    back[start] += back[start + size] * self.chance[cuts[size - 1][:, start]]
            share = counts[part] / np.maximum(back[0], 1e-300)
            for start in range(width):
                for size in range(1, min(width - start, self.longest) + 1):
                    row = cuts[size - 1][:, start]
                    use = front[start] * self.chance[row] * back[start + size] * share
                    for k in range(len(self.languages)):
                        total[:, k] += np.bincount(row, use[:, k], minlength=len(total))
        return LanguageModel(self.languages, self.pieces, _normalised(total), self.longest)


def _normalised(counts: np.ndarray) -> np.ndarray:
    chance = counts + 0.01
    chance[-1] = 0
    return chance / np.maximum(chance.sum(0), 1e-300)


def train(languages: list[str], pieces: np.ndarray, longest: int, words: list[str], counts: np.ndarray,
          rounds: int = 2) -> LanguageModel:
    """Piece probabilities from how often each language has each word (at most 64 characters)."""
    start = LanguageModel(languages, pieces, np.zeros((len(pieces) + 2, len(languages))), longest)
    seen = np.zeros_like(start.chance)
    for part, codes, _ in _groups(words):
        for rows in start._cuts(codes):
            for k in range(len(languages)):
                weight = np.repeat(counts[part, k], rows.shape[1])
                seen[:, k] += np.bincount(rows.ravel(), weight, minlength=len(seen))
    model = LanguageModel(languages, pieces, _normalised(seen), longest)
    for _ in range(rounds):
        model = model.improved(words, counts)
    return model


def fit_languages(docs: DataFrame, vocabulary: str, *, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang", sample: int = 400, longest_text: int = 100_000) -> LanguageModel:
    """Learn from at most ``sample`` documents per language, picked by a hash of their id.

    Of each of them the first ``longest_text`` characters are used, so that the words that reach the
    driver are bounded; texts are told apart by all of their words.

    ``vocabulary`` is the path of a sentencepiece model.  Runs without white space, as in Chinese or
    Thai, are learned in parts of at most 64 characters.  Rows without text, id or language are
    left out.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    picked = rows.where("id IS NOT NULL AND lang IS NOT NULL AND text IS NOT NULL").select(
        F.col("id").alias("picked"), F.col("lang").alias("known"), F.pmod(F.hash("id"), F.lit(64)).alias("part"))
    for group in (["known", "part"], ["known"]):      # first within parts, so that no task gets a whole language
        order = Window.partitionBy(*group).orderBy(F.xxhash64("picked"), "picked")
        picked = picked.withColumn("place", F.row_number().over(order)).where(F.col("place") <= sample)
    picked = picked.select("picked", "known").distinct()
    words = rows.join(F.broadcast(picked), (F.col("id") == F.col("picked")) & (F.col("lang") == F.col("known"))) \
        .select("lang", F.explode(F.regexp_extract_all(F.left("text", F.lit(longest_text)), F.lit(r"\S{1,64}"), F.lit(0))).alias("word")) \
        .groupBy("lang", "word").count().toPandas()
    table = words.pivot_table(index="word", columns="lang", values="count", fill_value=0, sort=True)
    return train(list(table.columns), *read_pieces(vocabulary), list(table.index), table.to_numpy(float))


class _Scorer:
    """Scores texts with word scores kept between batches."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.places: dict[str, int] = {}
        self.scores = np.zeros((0, len(self.model.languages)))

    def __call__(self, texts: list[str | None]) -> Iterator[tuple[str, float]]:
        if len(self.places) > REMEMBERED:
            self._forget()
        place = self.places.setdefault
        rows = [np.fromiter((place(w, len(self.places)) for w in (t or "").split()), np.int64)
                for t in texts]
        new = list(self.places)[len(self.scores):]
        self.scores = np.concatenate([self.scores, self.model.word_scores(new)])
        for text, row in zip(texts, rows):
            total = self.scores[row].sum(0)
            if not len(total) or not any(map(str.isalpha, text or "")):
                yield "und", 0.0
                continue
            best = int(total.argmax())
            yield self.model.languages[best], float(1 / np.exp(total - total[best]).sum())


def tell_languages(docs: DataFrame, model: LanguageModel, *, text_col: str = "text",
                   lang_col: str = "lang_pred", score_col: str = "lang_score") -> DataFrame:
    """Add the likeliest language of the whole text and its probability among the known ones.

    A text that is null or has no letter gets ``und`` and 0.  Existing columns of those names are
    replaced.
    """
    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        score = _Scorer(model)
        for batch in texts:
            found = [x for i in range(0, len(batch), 500) for x in score(batch[i:i + 500].to_pylist())]
            yield pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.string()),
                                              pa.array([x[1] for x in found], pa.float64())],
                                             names=["lang", "score"])

    told = F.arrow_udf(run, "lang string, score double", F.ArrowUDFType.SCALAR_ITER)(text_col)
    return docs.withColumn("_told", told).withColumn(lang_col, F.col("_told.lang")).withColumn(
        score_col, F.col("_told.score")).drop("_told")
