"""Fingerprint documents by consistent weighted sampling of their words.

Every word has a weight in a document.  For each of ``samples`` draws, the word's Gamma and
uniform numbers, hashed from the word alone, give a value that depends on its weight in steps, and
the smallest value in the document is the sample.  Two documents have the same sample with a
probability equal to the generalised Jaccard similarity of their weights: the sum of the
smaller weights over the sum of the larger ones.

Everything is built from Spark's own functions and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

SAMPLES = 32
_DIGITS = 4


def _uniform(bits: Column, part: int) -> Column:
    """A number strictly between 0 and 1 from one of three 21-bit parts of a hash."""
    cut = F.shiftrightunsigned(bits, 21 * part).bitwiseAND(F.lit((1 << 21) - 1))
    return (cut + 0.5) / float(1 << 21)


def _sample_value(term: Column, log_weight: Column, draw: int) -> Column:
    """The logarithm of the value whose minimum over the terms is sample ``draw``.

    With r and c from Gamma(2, 1) and b uniform, the weight counts in steps
    ``t = floor(ln(weight) / r + b)``, and the value is ``c * exp(-r * (t - b + 1))``.
    """
    one, two = F.xxhash64(term, F.lit(2 * draw)), F.xxhash64(term, F.lit(2 * draw + 1))
    b = _uniform(one, 2)
    r = -F.ln(_uniform(one, 0) * _uniform(one, 1))
    c = -F.ln(_uniform(two, 0) * _uniform(two, 1))
    return F.ln(c) - r * (F.floor(log_weight / r + b) - b + 1)


def sample_terms(terms: DataFrame, keys: list[str], *, term_col: str = "term",
                 weight_col: str = "weight", samples: int = SAMPLES) -> DataFrame:
    """One ``fingerprint`` per value of ``keys`` from its distinct weighted terms.

    ``term_col`` is a bigint hash of the term, ``weight_col`` its weight; terms whose weight is
    null, zero or negative don't count.  A fingerprint has four hexadecimal digits per sample.
    """
    weighted = terms.where(F.col(weight_col) > 0).withColumn("_log", F.ln(weight_col))
    least = weighted.groupBy(*keys).agg(*[
        F.min(_sample_value(F.col(term_col), F.col("_log"), k)).alias(f"_s{k}") for k in range(samples)])
    digits = [F.lpad(F.lower(F.hex(F.pmod(F.xxhash64(f"_s{k}"), F.lit(1 << 4 * _DIGITS)))), _DIGITS, "0")
              for k in range(samples)]
    return least.select(*keys, F.concat(*digits).alias("fingerprint"))


def fingerprint_texts(docs: DataFrame, keys: list[str], *, text_col: str = "text",
                      samples: int = SAMPLES) -> DataFrame:
    """Return ``keys`` and a ``fingerprint`` of each whole text; ``keys`` must name one row.

    Words are runs of anything but white space, in lower case.  A word weighs its number of
    occurrences times its length in characters, as long words say more about a text than the
    short ones that every text repeats.  Equal texts have equal fingerprints.  A text without
    words, or a null one, has the fingerprint of one empty word.  If ``docs`` is already
    partitioned by some of the ``keys``, nothing is shuffled.
    """
    words = F.split(F.lower(F.trim(F.coalesce(F.col(text_col), F.lit("")))), r"\s+")
    terms = docs.select(*keys, F.explode(words).alias("_word")).select(
        *keys, F.xxhash64("_word").alias("term"), F.greatest(F.length("_word"), F.lit(1)).alias("_length"))
    weighted = terms.groupBy(*keys, "term").agg(F.sum("_length").alias("weight"))
    return sample_terms(weighted, keys, samples=samples)


def likeness(a: Column, b: Column, samples: int = SAMPLES) -> Column:
    """Share of equal samples, the estimate of the generalised Jaccard similarity."""
    part = lambda text, k: F.substring(text, k * _DIGITS + 1, _DIGITS)
    return sum((part(a, k) == part(b, k)).cast("int") for k in range(samples)) / float(samples)
