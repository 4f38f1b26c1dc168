"""Rule-based URL filtering with a character n-gram model fallback, using only Spark built-in functions.

One character-level Markov model is trained on the URLs that the rules allow, and another on those they block.
Both interpolate all n-gram orders up to the maximum (Witten and Bell 1991), so each character is predicted from
the longest observed context. A URL's `ratio` is its per-character log-likelihood ratio under the two models.
A held-out set of rule-labelled URLs is used to calibrate the ratio into a probability.

The model tables grow with the input, so they are joined rather than collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    explode,
    left,
    lit,
    log,
    pmod,
    regexp_extract,
    regexp_extract_all,
    right,
    sequence,
    struct,
    translate,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from searchtrail.llm.corpus import null_to_empty, store
from searchtrail.operators.lookup import lookup
from searchtrail.sources.scratch import with_ids

ALLOW, BLOCK = VERDICTS = ("allow", "block")
NGRAM_ORDER = 5
# One fold of the rule-labelled URLs is held out from training and used for calibration.
CALIBRATION_FOLDS = 5
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_START, _END = "\x02", "\x03"
_UNSEEN_CHAR_PROBABILITY = 1 / 256


class Rule(NamedTuple):
    """An allow or block rule that matches `host` and all its subdomains, for paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def judge_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    order: int = NGRAM_ORDER,
    min_probability: float = 0.5,
) -> DataFrame:
    """Classify each row's URL, returning `page_id`, `host`, `path`, `rule`, `verdict`, `ratio` and `allow_probability`.

    The longest matching rule applies, with ties going to the first. If none matches, `rule` is null and the URL
    is allowed if its probability is at least `min_probability`. The probability is 0.5 if no rule matches any URL.

    The host follows the first `://`, with A-Z lowercased. A URL that is null or lacks `://` has an empty host and
    path, and a null URL is scored as empty. Duplicate rows are counted separately, `page_id` may be null, other
    columns are ignored, and empty input returns no rows. URLs are scored without truncation.
    """
    labelled = with_ids(_apply_rules(pages, rules), "row")
    is_held_out = pmod(xxhash64("url"), lit(CALIBRATION_FOLDS)) == 0
    padded = concat(lit(_START * (order - 1)), "url", lit(_END))
    ngram = explode(
        regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order}}}))."), 1)
    ).alias("gram")
    # Materialize the n-grams; otherwise Spark estimates one row per URL and may broadcast them.
    ngrams = store(
        labelled.withColumn("teaches", when(~is_held_out, col("ruling"))).select(
            "row", "teaches", ngram
        )
    )
    ratios = lookup(
        ngrams.drop("teaches"), _log_ratios(ngrams, order), ["gram"], "inner"
    )
    scored = store(
        labelled.join(ratios.groupBy("row").agg(avg("log_ratio").alias("ratio")), "row")
    )

    slope, intercept = _calibrate(scored.filter(is_held_out))
    probability = 1 / (1 + exp(-(slope * col("ratio") + intercept)))
    verdict = coalesce(
        "ruling", when(probability >= min_probability, ALLOW).otherwise(BLOCK)
    )
    return scored.select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        "ratio",
        probability.alias("allow_probability"),
    )


def _apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    url = null_to_empty("url")
    host = translate(
        regexp_extract(url, _HOST_AND_PATH, 1), ascii_uppercase, ascii_lowercase
    )
    path = regexp_extract(url, _HOST_AND_PATH, 2)
    parsed = pages.select(
        "page_id", url.alias("url"), host.alias("host"), path.alias("path")
    )
    rule_matches = [
        when(
            rule.fits(col("host"), col("path")),
            lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    longest_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    return parsed.withColumns({"rule": longest_match[0], "ruling": longest_match[1]})


def _log_ratios(ngrams: DataFrame, order: int) -> DataFrame:
    """Return the allow/block log-likelihood ratio of the last character of each distinct `gram`, given its context."""
    counts = ngrams.groupBy("gram").agg(
        *(count_if(col("teaches") == label).alias(label) for label in VERDICTS)
    )
    suffix_counts = (
        counts.withColumn("length", explode(sequence(lit(1), lit(order))))
        .groupBy("length", right("gram", "length").alias("gram"))
        .agg(*(F.sum(label).alias(label) for label in VERDICTS))
    )
    # No key skew: the alphabet size bounds both the rows per context and the extensions per n-gram.
    context_window = Window.partitionBy(left("gram", col("length") - 1))

    def compute_weights(label: str) -> Column:
        """Return the discounted probability (`own`) and the backoff weight for the next lower order (`shorter`)."""
        total = F.sum(label).over(context_window)
        num_distinct = count_if(col(label) > 0).over(context_window)
        discounted = try_divide(col(label), total + num_distinct)
        backoff = try_divide(num_distinct, total + num_distinct)
        return struct(
            coalesce(discounted, lit(0.0)).alias("own"),
            coalesce(backoff, lit(1.0)).alias("shorter"),
        )

    model = store(
        suffix_counts.select(
            "length",
            "gram",
            *(compute_weights(label).alias(label) for label in VERDICTS),
        )
    )
    prev_cols = [f"previous_{label}" for label in VERDICTS]
    interpolated = [
        col(label).own + col(label).shorter * col(f"previous_{label}")
        for label in VERDICTS
    ]
    level = model.filter(col("length") == 1).withColumns(
        dict.fromkeys(prev_cols, lit(_UNSEEN_CHAR_PROBABILITY))
    )
    for length in range(2, order + 1):
        next_level = model.filter(col("length") == length).withColumn(
            "suffix", right("gram", lit(length - 1))
        )
        level = next_level.join(
            level.select("gram", *interpolated).toDF("suffix", *prev_cols), "suffix"
        )
    return store(
        level.select("gram", log(interpolated[0] / interpolated[1]).alias("log_ratio"))
    )


def _calibrate(held_out: DataFrame) -> tuple[float, float]:
    """Fit the slope and intercept of the `allow` log odds, assuming Gaussian ratios with equal class variances.

    Falls back to the uncalibrated ratio if the held-out data is insufficient to show that allowed URLs score higher.
    """
    moments = (
        held_out.groupBy("ruling")
        .agg(count("*"), avg("ratio"), var_pop("ratio"))
        .collect()
    )
    class_stats = {label: stats for label, *stats in moments}
    if not all(label in class_stats for label in VERDICTS):
        return 1.0, 0.0
    (allow_count, allow_mean, allow_var), (block_count, block_mean, block_var) = (
        class_stats[ALLOW],
        class_stats[BLOCK],
    )
    pooled_var = (allow_count * allow_var + block_count * block_var) / (
        allow_count + block_count
    )
    if allow_mean <= block_mean or pooled_var == 0:
        return 1.0, 0.0
    slope = (allow_mean - block_mean) / pooled_var
    return (
        slope,
        math.log(allow_count / block_count) - slope * (allow_mean + block_mean) / 2,
    )
