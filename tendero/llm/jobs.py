"""Ready-made jobs over a folder holding ``documents``, ``labels``, ``pages`` and ``embeddings``.

Each function takes a ``SparkSession`` and the folder and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tendero.llm.byte_pairs import decode_ids, encode_texts
from tendero.llm.hard_negatives import mine_hard_negatives
from tendero.llm.language import fit_languages, tell_languages
from tendero.llm.mixture import mix_sources
from tendero.llm.near_duplicates import near_duplicate_groups
from tendero.llm.packing import cut_documents, pack_pieces
from tendero.llm.phrases import mine_phrases
from tendero.llm.rendered_text import render_pages
from tendero.llm.repeated_lines import LineIndex
from tendero.llm.toxicity import fit_toxicity, score_toxicity
from tendero.llm.vector_links import link_vectors
from tendero.session import run_dir, shared_dir
from tendero.sources.tables import table_path


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def _fold(parts: int) -> Column:
    """A document's part of the collection, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the decoded bytes."""
    ranks = _vocabulary("byte_bpe_50k.tiktoken")
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    decoded = decode_ids(encode_texts(docs, ranks), ranks)
    return decoded.select(
        "doc_id", F.floor(F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The visible text of every page."""
    return render_pages(_table(spark, base_dir, "pages")).select("page_id", "url", "text")


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    shared_dir(spark)
    return near_duplicate_groups(_table(spark, base_dir, "documents"), shingle=2)


def lines_dropped(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many lines each document loses because other documents repeat them."""
    shared_dir(spark)
    docs = _table(spark, base_dir, "documents")
    index = LineIndex(spark, run_dir(spark, "lines"))
    index.add(docs)
    return index.clean(docs).select("doc_id", "n_lines", "n_dropped",
                                    F.sha2("text", 256).alias("kept_sha256"))


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's toxicity, learned from two thirds of the labels."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, _table(spark, base_dir, "labels").where(_fold(3) != 1))
    return score_toxicity(docs, model, score_col="score").select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words taken from each document when the sources are mixed to their targets."""
    shared_dir(spark)
    return mix_sources(_table(spark, base_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's language, learned from three quarters of the documents."""
    docs = _table(spark, base_dir, "documents")
    model = fit_languages(docs.where(_fold(4) != 2), _vocabulary("piece_bpe_32k.model"))
    return tell_languages(docs.select("doc_id", "text"), model, score_col="score").select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def linked_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups among the embeddings at a cosine of 0.9."""
    shared_dir(spark)
    return link_vectors(_table(spark, base_dir, "embeddings"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document goes when all are packed into sequences of 1,024 tokens."""
    pieces = cut_documents(_table(spark, base_dir, "documents"), _vocabulary("byte_bpe_50k.tiktoken"))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def hard_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, scored in whole numbers.

    Every seventh vector gets the next label, so that some neighbours carry a wrong one.
    """
    vectors = _table(spark, base_dir, "embeddings").where(F.forall(
        F.coalesce("embedding", F.array()),
        lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(vectors.select("vec_id", label.alias("label"), whole.alias("embedding")),
                               F.col("vec_id") % 100 == 0)


def phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The strongest collocations of each language."""
    return mine_phrases(_table(spark, base_dir, "documents"))
