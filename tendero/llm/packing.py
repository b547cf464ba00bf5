"""Pack tokenized documents into as few sequences of a fixed length as possible.

Documents become pieces no longer than a sequence.  Blocks of pieces are packed side by side on
the cluster: first each piece goes, longest first, to the fullest sequence that still takes it,
then a local search moves pieces, or exchanges one or two for one, between sequences that are not
full.  Each step makes a fuller sequence fuller, so the emptiest ones drain until they vanish.
What is left in half-empty sequences of all blocks is packed again, until one block holds it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, functions as F, types as T

from tendero.llm.batches import small_batches
from tendero.llm.byte_pairs import PATTERN, read_ranks
from tendero.session import run_dir

LENGTH = 1024
BLOCK = 40_000


def cut_documents(docs: DataFrame, ranks: str, *, id_col: str = "doc_id", text_col: str = "text",
                  length: int = LENGTH, end: int = 2) -> DataFrame:
    """Encode whole texts, add the token ``end`` and cut what is longer than ``length``.

    Returns ``id_col``, ``piece`` (from 0), ``start`` (the document's tokens before it), ``length``
    and ``token_ids`` (little-endian unsigned 32-bit numbers).  All pieces of a cut document have
    the full length but the first, which takes the remainder.  A null text counts as empty and is
    one piece with the end token; repeated rows and null ids are documents of their own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("packing", pat_str=PATTERN, mergeable_ranks=read_ranks(ranks),
                                     special_tokens={})
        for batch in batches:
            rows, numbers, starts, lengths, tokens = [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                ids = np.array([*encoding.encode_ordinary(text.as_py() or ""), end], "<u4")
                edges = [0, *range(len(ids) % length or length, len(ids) + 1, length)] \
                    if len(ids) > length else [0, len(ids)]
                for number, (a, b) in enumerate(zip(edges, edges[1:])):
                    rows.append(row)
                    numbers.append(number)
                    starts.append(a)
                    lengths.append(b - a)
                    tokens.append(ids[a:b].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(numbers, pa.int32()),
                 pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(tokens, pa.binary())],
                names=schema.names)

    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("token_ids", T.BinaryType())])
    return docs.select(id_col, text_col).mapInArrow(run, schema)


def fill_sequences(sizes: np.ndarray, length: int) -> np.ndarray:
    """The number of the sequence that each piece goes to; no sequence exceeds ``length``.

    ``sizes`` are whole numbers from 1 to ``length``.
    """
    place = _best_fit(sizes, length)
    return _drain(sizes.astype(np.int64), place, length) if len(sizes) else place


def _best_fit(sizes: np.ndarray, length: int) -> np.ndarray:
    """Longest first, each piece to the sequence with the least room that still takes it."""
    place = np.zeros(len(sizes), np.int64)
    by_room: list[list[int]] = [[] for _ in range(length + 1)]
    rooms, used = 0, 0                    # bit r of rooms is set when a sequence has room r
    for item, size in zip(np.argsort(-sizes, kind="stable").tolist(), np.sort(sizes)[::-1].tolist()):
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            number = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, number, used = length, used, used + 1
        place[item] = number
        if room > size:
            by_room[room - size].append(number)
            rooms |= 1 << (room - size)
    return place


def _drain(sizes: np.ndarray, place: np.ndarray, length: int) -> np.ndarray:
    """Local search: empty the least full sequences into the room of the others.

    A step gives one or two pieces of the emptiest sequence to a fuller one and may take one
    smaller piece back.  Among all steps the one that most increases the sum of squared fills is
    made.  The search ends when no sequence fewer is possible or no step is left.
    """
    fill = np.bincount(place, weights=sizes).astype(np.int64)
    fewest = -(-int(sizes.sum()) // length)
    spare = np.flatnonzero(fill[place] < length)      # pieces in sequences with room
    size, at = sizes[spare], place[spare]
    left, stuck = np.count_nonzero(fill), np.zeros(len(fill), bool)
    while left > fewest:
        open_bins = np.where((fill == 0) | stuck, length, fill)
        donor = int(open_bins.argmin())
        if open_bins[donor] == length:
            break
        own = np.flatnonzero(at == donor)
        best = _best_step(size, at, fill, own, donor, length)
        if best is None:
            stuck[donor] = True
            continue
        given, target, back = best
        at[given] = target
        moved = int(size[given].sum())
        if back is not None:
            at[back] = donor
            moved -= int(size[back])
        fill[donor] -= moved
        fill[target] += moved
        left -= fill[donor] == 0
    place = place.copy()
    place[spare] = at
    return np.unique(place, return_inverse=True)[1]


def _best_step(size, at, fill, own, donor, length):
    """The pieces to give, the sequence that gets them and the piece it returns (or None)."""
    room = length - fill
    room[donor] = 0
    room[fill == 0] = 0
    best, step = 0, None
    sets = [[i] for i in own] + [[i, j] for n, i in enumerate(own) for j in own[n + 1:]]
    seen = set()
    for given in sets:
        total = int(size[given].sum())
        if total in seen:
            continue
        seen.add(total)
        fits = np.flatnonzero(room >= total)
        if len(fits):                      # move without return: the fullest that takes it
            target = int(fits[fill[fits].argmax()])
            gain = total * (int(fill[target]) - int(fill[donor]) + total)
            if gain > best:
                best, step = gain, (given, target, None)
        more = total - size
        gains = np.where((more > 0) & (more <= room[at]), more * (fill[at] - fill[donor] + more), 0)
        back = int(gains.argmax())
        if gains[back] > best:
            best, step = int(gains[back]), (given, int(at[back]), back)
    return step


def pack_pieces(pieces: DataFrame, *, length: int = LENGTH, block: int = BLOCK) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (the place in the sequence, without gaps) to pieces.

    ``pieces`` has a column ``length`` from 1 to the sequence length; every other column is carried
    along, and existing columns of the two added names are replaced.  About ``block`` pieces are
    packed in one task.  An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    folder = run_dir(spark, "packing")
    kept = pieces.drop("sequence_id", "offset")
    with small_batches(spark):
        kept.withColumn("_at", F.monotonically_increasing_id()).write.parquet(f"{folder}/pieces")
    rows, closed, level = spark.read.parquet(f"{folder}/pieces"), None, 0
    while True:
        blocks = 1 + rows.count() // block
        packed = _pack_blocks(rows, blocks, level, length)
        packed.write.parquet(f"{folder}/packed{level}")
        packed = spark.read.parquet(f"{folder}/packed{level}")
        done = packed if blocks == 1 else packed.where("NOT _open")
        closed = done if closed is None else closed.unionByName(done)
        if blocks == 1:
            return closed.drop("_at", "_open")
        rows, level = packed.where("_open").drop("_open", "sequence_id", "offset"), level + 1


def _pack_blocks(rows: DataFrame, blocks: int, level: int, length: int) -> DataFrame:
    def run(table: pa.Table) -> pa.Table:
        number = table.column("_block")[0].as_py()
        table = table.drop_columns(["_block"]).sort_by("_at")
        sizes = table.column("length").to_numpy()
        place = fill_sequences(sizes, length)
        fill = np.bincount(place, weights=sizes)
        order = np.argsort(place, kind="stable")
        before = np.cumsum(sizes[order]) - sizes[order]
        first = np.flatnonzero(np.diff(place[order], prepend=-1))
        offset = np.empty(len(sizes), np.int64)
        offset[order] = before - np.repeat(before[first], np.diff(np.append(first, len(order))))
        for name, values in (("_open", pa.array(fill[place] * 2 < length)),
                             ("sequence_id", pa.array(place + (level << 56) + (number << 24))),
                             ("offset", pa.array(offset))):
            table = table.append_column(name, values)
        return table

    schema = T.StructType([*rows.schema.fields, T.StructField("_open", T.BooleanType()),
                           T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return rows.withColumn("_block", F.pmod(F.xxhash64("_at"), F.lit(blocks))).groupBy(
        "_block").applyInArrow(run, schema)


def pack_documents(docs: DataFrame, ranks: str, *, id_col: str = "doc_id", text_col: str = "text",
                   length: int = LENGTH, end: int = 2) -> DataFrame:
    """Encode, cut and pack documents; returns their pieces with token ids and places."""
    return pack_pieces(cut_documents(docs, ranks, id_col=id_col, text_col=text_col, length=length,
                                     end=end), length=length)
