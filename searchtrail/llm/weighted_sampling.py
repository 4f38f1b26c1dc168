"""Document fingerprints by consistent weighted sampling (Ioffe 2010), in built-in functions only.

A document is a bag of lower-case words, each weighted by its count. Two fingerprints agree in a sample with
a probability equal to the generalised Jaccard similarity of the bags: the sum of the lesser weights over the
sum of the greater ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    coalesce,
    col,
    concat,
    floor,
    get,
    inline_outer,
    lit,
    log,
    lower,
    lpad,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from searchtrail.llm.corpus import null_to_empty

# The likeness of 64 samples has a standard error of at most 1/16.
SAMPLES = 64
_SAMPLE_DIGITS = 8
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def compute_fingerprints(
    documents: DataFrame, keys: Sequence[str] = ("doc_id",), samples: int = SAMPLES
) -> DataFrame:
    """The `keys` and a `fingerprint` of eight hex digits per sample, for each distinct row of keys and `text`.

    Words are counted within their row and samples are minimised before the shuffle, so only fingerprints
    move, and not even those if the rows are partitioned by one of the keys. Null and blank texts share one
    fingerprint that agrees with no other. Repeated rows give one row, keys may be null, other columns are
    ignored, and an empty table gives no rows.
    """
    inner_keys = [f"key_{number}" for number in range(len(keys))]
    text = null_to_empty("text")
    words = regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)
    bags = documents.select(
        *keys, F.hash(text), sort_array(transform(words, lambda word: xxhash64(word)))
    )
    terms = _with_weights(bags.toDF(*inner_keys, "variant", "terms"))
    draws = {f"draw_{number}": F.min(_draw(number)) for number in range(samples)}
    least = terms.groupBy(*inner_keys, "variant").agg(
        *(draw.alias(name) for name, draw in draws.items())
    )
    digits = [
        lpad(
            F.hex(F.hash(name).cast("long").bitwiseAND(2**32 - 1)), _SAMPLE_DIGITS, "0"
        )
        for name in draws
    ]
    return least.select(*inner_keys, lower(concat(*digits))).toDF(*keys, "fingerprint")


def likeness(left: Column | str, right: Column | str) -> Column:
    """The share of samples in which two fingerprints agree: an estimate of their similarity, from 0 to 1."""
    mine, theirs = (
        regexp_extract_all(side, lit(f".{{{_SAMPLE_DIGITS}}}"), 0)
        for side in (left, right)
    )
    return size(
        array_remove(zip_with(mine, theirs, lambda a, b: a == b), False)
    ) / size(mine)


def _with_weights(bags: DataFrame) -> DataFrame:
    """Replace the sorted hashes in `terms` by a row per run: its `term` and `weight`. No terms give one null."""
    terms = col("terms")
    last_of_run = transform(
        terms, lambda term, at: when(~term.eqNullSafe(get(terms, at + 1)), at)
    )
    runs = bags.withColumn("lasts", array_compact(last_of_run))
    weighted = transform(
        "lasts",
        lambda last, run: struct(
            get(terms, last).alias("term"),
            (last - coalesce(get("lasts", run - 1), lit(-1)))
            .cast("double")
            .alias("weight"),
        ),
    )
    return runs.select(*bags.drop("terms").columns, inline_outer(weighted))


def _uniforms(bits: Column) -> tuple[Column, Column]:
    """Two independent numbers strictly between 0 and 1 from the halves of a hash."""
    return (shiftrightunsigned(bits, 32) + 0.5) * 2.0**-32, (
        bits.bitwiseAND(2**32 - 1) + 0.5
    ) * 2.0**-32


def _draw(number: int) -> Column:
    """The term's value in one sample. The least value wins, and it identifies both the term and its level `t`.

    With r and c drawn from Gamma(2, 1) and b uniform, the level is t = floor(ln(weight) / r + b) and the value
    c / exp(r * (t - b + 1)). Here r = -ln(u * v) and b = -ln(v) / r, which have that joint distribution. The
    value is then c * u * (u * v) ** t, and t is zero whenever weight * u < 1, which spares most logarithms.
    """
    seed = xxhash64("term", lit(number))
    weight = col("weight")
    (u, v), (p, q) = _uniforms(seed), _uniforms(xxhash64(seed))
    level = floor(log(weight / v) / -log(u * v))
    return -log(p * q) * u * when(weight * u < 1, 1.0).otherwise(F.pow(u * v, level))
