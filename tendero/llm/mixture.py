"""Mix the documents of several sources to target sizes, preferring good documents.

Method: weighted sampling without replacement by exponential keys (Efraimidis and
Spirakis).  Every document draws ``-ln(u) / quality`` with ``u`` hashed from its id, and its
source is read in key order until the target is met.  A target above the source's size first
takes whole passes over the source, then selects documents for the remaining part.

The running total over a source is computed in two levels.  Keys fall into ``SLOTS`` ordered
slots, dealt so that low keys and high ones spread alike; the totals of the slots give each one its
offset, and only inside a slot are rows sorted.  No source is ever sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

SLOTS = 16_384


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def prose_share(text: Column) -> Column:
    """Share of letters and spaces among a text's characters, from 0.05 to 1."""
    letters = F.length(F.regexp_replace(text, r"[^\p{L} ]+", ""))
    return F.greatest(F.lit(0.05), F.coalesce(F.try_divide(letters, F.length(text)), F.lit(0.05)))


def slot_of(key: Column) -> Column:
    """The slot of a key from 0 to infinity; higher keys never have lower slots."""
    return F.least(F.lit(SLOTS - 1), F.floor(key / (1 + key) * SLOTS))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float,
                   passes: float) -> DataFrame:
    """How much to take from each source (``source``, ``size``: one row per source).

    The sources, ordered by code point with null last, weigh ``weights`` in turn and divide
    ``share`` times the total size.  A source gives at most ``passes`` times its size; what it
    cannot give is divided again among the others by weight.  All sources below that bound end
    at one common level per unit of weight, which is the largest level found when the sources
    are filled up in the order in which they reach the bound.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weighed = sizes.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int")))
    bound = F.col("size") * passes
    order = Window.orderBy(bound / F.col("weight"), F.col("source").isNull(), "source")
    left = F.sum("size").over(Window.partitionBy()) * share - (
        F.sum(bound).over(order.rowsBetween(Window.unboundedPreceding, 0)) - bound)
    weight_left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    return weighed.withColumn("level", left / weight_left).withColumn(
        "target", F.least(bound, F.max("level").over(Window.partitionBy()) * F.col("weight"))
    ).select("source", "size", F.col("target").cast("double"))


def mix_sources(docs: DataFrame, *, id_col: str = "doc_id", source_col: str = "source",
                text_col: str = "text", weights: tuple[float, ...] = (3, 1, 2),
                share: float = 1.5, passes: float = 2, seed: int = 0,
                quality: Column | None = None,
                row_col: str | None = None) -> DataFrame:
    """How often each document enters a mix whose sources meet target sizes in words.

    Returns one row per input row: the id, ``source``, ``size`` (words), ``source_size``,
    ``target`` (of its source, see ``source_targets``), ``copies`` (times taken) and ``taken``
    (words taken); with ``row_col`` also the whole input row as a struct.  A source ends within half the size of one document of its target.  The
    same rows and ``seed`` give the same mix.  Documents of higher ``quality`` are likelier to be
    taken once more: a column of positive numbers such as a learned score (null or less than 0.001
    counts as 0.001), by default ``prose_share``.  Null texts have size 0, null sources form one source, rows with equal ids
    share one random draw, and rows without an id draw by their text.  Needs ``spark.checkpoint.dir``.
    """
    text, source = F.col(text_col), F.col(source_col).cast("string")
    drawn = F.when(F.col(id_col).isNull(), F.xxhash64(F.lit(seed), text)).otherwise(
        F.xxhash64(F.lit(seed), F.col(id_col)))
    draw = (F.shiftrightunsigned(drawn, 11) + 0.5) / 2.0 ** 53
    weight = prose_share(text) if quality is None else F.greatest(F.lit(0.001), F.nanvl(
        quality.cast("double"), F.lit(0.0)))
    rows = docs.select(
        *([F.struct("*").alias("row")] if row_col else []), F.xxhash64(text).alias("digest"),
        F.col(id_col).alias("id"), source.alias("source"), word_count(text).alias("size"),
        (-F.ln(draw) / weight).alias("key")).withColumn(
        "slot", slot_of(F.col("key"))).withColumn(
        "name", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).checkpoint()

    slots = rows.groupBy("source", "name", "slot").agg(F.sum("size").alias("slot_size"))
    sizes = slots.groupBy("source").agg(F.sum("slot_size").alias("size"))
    targets = source_targets(sizes, weights, share, passes).select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("name"),
        F.col("size").alias("source_size"), "target")
    before = F.sum("slot_size").over(Window.partitionBy("name").orderBy("slot")) - F.col("slot_size")
    offsets = slots.select("name", "slot", before.alias("before")).join(targets, "name")

    whole = F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0))
    inside = Window.partitionBy("name", "slot").orderBy("key", "id", "digest").rowsBetween(
        Window.unboundedPreceding, 0)
    middle = F.col("before") + F.col("upto") - F.col("size") / 2
    return rows.withColumn("upto", F.sum("size").over(inside)).join(offsets, ["name", "slot"]) \
        .withColumn("whole", whole) \
        .withColumn("copies", (F.col("whole") + F.when(
            middle < F.col("target") - F.col("whole") * F.col("source_size"), 1).otherwise(0))) \
        .select(F.col("id").alias(id_col), "source", "size", "source_size", "target", "copies",
                (F.col("copies") * F.col("size")).alias("taken"),
                *([F.col("row").alias(row_col)] if row_col else []))


def repeat_to_mix(docs: DataFrame, **options) -> DataFrame:
    """The input rows, each as often as ``mix_sources`` takes it."""
    return mix_sources(docs, row_col="row", **options).where("copies > 0").select(
        "row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")
