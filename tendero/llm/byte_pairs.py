"""Encode texts with a byte-level BPE vocabulary and decode the ids again.

Encodings are put together like values of a monoid: a piece of text is halved until parts
are short, the parts are encoded, and neighbours are joined up the tree.  A join re-encodes a
window around the seam and lets it grow until both of its outer borders hold.  A border between
two tokens holds if encoding the bytes of just these two gives the same two tokens.  A sequence
in which every border holds is the encoding of its bytes, so tokens outside the window can no
longer change.  A long run without spaces thus costs about as much per byte as a short word.
Decoding concatenates neighbours up a tree in the same way.
"""

from __future__ import annotations

import base64
import re
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import tiktoken
from pyspark.sql import DataFrame, functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF, SHORT = 4, 32
REMEMBERED = 300_000
_PART = 1 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a ``.tiktoken`` file (base64 token and rank per line) with their ids."""
    files, name = pyarrow.fs.FileSystem.from_uri(path if "://" in path else f"file://{path}")
    with files.open_input_stream(name) as data:
        pairs = (line.split() for line in data.read().splitlines() if line)
        return {base64.b64decode(token): int(rank) for token, rank in pairs}


def _ranges(kind: str) -> str:
    """Every character whose general category starts with ``kind``, as ranges for a pattern."""
    has = [unicodedata.category(chr(i))[0] == kind for i in range(sys.maxunicode + 1)] + [False]
    edges = [i for i in range(len(has)) if has[i] != has[i - 1]]
    return "".join(f"{chr(a)}-{chr(b - 1)}" for a, b in zip(edges[::2], edges[1::2]))


def split_pattern(pattern: str) -> re.Pattern:
    """Compile a pattern that may hold ``\\p{L}`` and ``\\p{N}``, which ``re`` does not know.

    White space is Unicode's own set, without the separators 0x1C to 0x1F that ``re`` adds.
    """
    classes = {r"\p{L}": _ranges("L"), r"\p{N}": _ranges("N"),
               r"\s": "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"}
    out = pattern.replace(r"\S", f"[^{classes[chr(92) + 's']}]")
    parts = re.split(r"(\[[^]]*\])", out)
    for name, chars in classes.items():
        parts = [p.replace(name, chars if p[:1] == "[" else f"[{chars}]") for p in parts]
        parts = re.split(r"(\[[^]]*\])", "".join(parts))
    return re.compile("".join(parts))


def _concatenate(parts: list[bytes]) -> bytes:
    """Join neighbours, then the joined neighbours, up to the whole."""
    while len(parts) > 1:
        parts = [a + b for a, b in zip(parts[::2], parts[1::2])] + parts[len(parts) & ~1:]
    return parts[0] if parts else b""


class BytePairs:
    """Encoder and decoder for one vocabulary, which must hold every single byte."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.split = split_pattern(pattern)
        self._merge = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks,
                                        special_tokens={})._encode_single_piece
        self._pieces: dict[str, bytes] = {}

    def _holds(self, left: int, right: int) -> bool:
        return self._merge(self.tokens[left] + self.tokens[right]) == [left, right]

    def _join(self, left: list[int], right: list[int]) -> list[int]:
        """The encoding of both parts' bytes, from the encodings of the parts."""
        if not left or not right or self._holds(left[-1], right[0]):
            return left + right
        a, b = len(left) - 1, 1
        while True:
            window = self._merge(b"".join(map(self.tokens.__getitem__, left[a:] + right[:b])))
            before = a == 0 or self._holds(left[a - 1], window[0])
            after = b == len(right) or self._holds(window[-1], right[b])
            if before and after:
                return left[:a] + window + right[b:]
            a, b = (a if before else a - 1), (b if after else b + 1)

    def _tree(self, data: bytes) -> list[int]:
        if len(data) <= LEAF:
            return self._merge(data)
        half = len(data) // 2
        return self._join(self._tree(data[:half]), self._tree(data[half:]))

    def _piece(self, piece: str) -> bytes:
        ids = np.array(self._tree(piece.encode("utf-8", "surrogatepass")), "<u4").tobytes()
        if len(piece) <= SHORT:
            if len(self._pieces) > REMEMBERED:
                self._pieces.clear()
            self._pieces[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit numbers.

        Every match of the split pattern is encoded by itself; special tokens are plain text.
        """
        known, new = self._pieces.get, self._piece
        return b"".join([known(piece) or new(piece) for piece in self.split.findall(text)])

    def decode(self, ids: bytes) -> bytes:
        """The bytes whose ids these are."""
        numbers = np.frombuffer(ids, "<u4")
        token = self.tokens.__getitem__
        return _concatenate([_concatenate([*map(token, numbers[i:i + _PART].tolist())])
                             for i in range(0, len(numbers), _PART)])


_LOADED: dict[str, BytePairs] = {}


def _loaded(path: str) -> BytePairs:
    if path not in _LOADED:
        _LOADED[path] = BytePairs(read_ranks(path))
    return _LOADED[path]


def encode_texts(docs: DataFrame, ranks_path: str, *, text_col: str = "text",
                 ids_col: str = "token_ids") -> DataFrame:
    """Add ``ids_col``: the token ids of each text as little-endian unsigned 32-bit numbers.

    ``ranks_path`` names a ``.tiktoken`` file that every executor can read.  A null text has no
    ids (an empty value).  An existing column of that name is replaced.
    """
    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pairs = _loaded(ranks_path)
        for batch in texts:
            yield pa.array([pairs.encode(x.as_py() or "") for x in batch], pa.binary())

    return docs.withColumn(ids_col, F.arrow_udf(run, "binary", F.ArrowUDFType.SCALAR_ITER)(text_col))


def decode_ids(docs: DataFrame, ranks_path: str, *, ids_col: str = "token_ids",
               bytes_col: str = "decoded") -> DataFrame:
    """Add ``bytes_col``: the bytes encoded by ``ids_col``; null ids give empty bytes."""
    def run(ids: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pairs = _loaded(ranks_path)
        for batch in ids:
            yield pa.array([pairs.decode(x.as_py() or b"") for x in batch], pa.binary())

    return docs.withColumn(bytes_col, F.arrow_udf(run, "binary", F.ArrowUDFType.SCALAR_ITER)(ids_col))
