"""Prepare a document collection for training: filter, deduplicate, mix and tokenize it.

Each stage takes the session, the documents that the stage before it kept and the folder of
tables, and returns what it keeps.  All but the last return the columns of ``documents``.
``run`` applies them one after another, each on the stored result of the one before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tendero.llm.byte_pairs import encode_texts
from tendero.llm.mixture import repeat_to_mix
from tendero.llm.near_duplicates import drop_near_duplicates
from tendero.llm.repeated_lines import LineIndex
from tendero.llm.toxicity import fit_toxicity, score_toxicity
from tendero.session import run_dir, shared_dir

TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity, learned from the labelled ones, reaches ``TOXIC``."""
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    score = max(docs.columns, key=len) + "_toxicity"      # no column of docs
    return score_toxicity(docs, model, score_col=score).where(F.col(score) < TOXIC).drop(score)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that three or more documents hold out of all but the last of them."""
    shared_dir(spark)
    index = LineIndex(spark, run_dir(spark, "lines"))
    index.add(docs)
    rows = docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("row"))
    new = {"text": F.col("text"), "n_chars": F.length("text")}
    return index.clean(rows, carry=["row"]).select([
        (new[c].cast(docs.schema[c].dataType) if c in new else F.col("row")[c]).alias(c) for c in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word runs."""
    shared_dir(spark)
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents from each source, some of them twice, to meet the sources' targets."""
    shared_dir(spark)
    return repeat_to_mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text; the ids are little-endian unsigned 32-bit numbers."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return encode_texts(docs, ranks).select(
        "doc_id", "source", F.floor(F.length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("MinHash near-dedup", keep_one_of_near_duplicates),
    ("mixing sources to target weights", mix),
    ("byte-level BPE encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each on the stored result of the one before it."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
