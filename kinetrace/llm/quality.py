"""Document-level and host-level quality filters, in pure Spark SQL.

If most of a host's documents fail a rule, its remaining documents are rejected too. To avoid rejecting small hosts
by chance, each host's failure rate is first shrunk towards a beta prior fitted across all hosts.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    avg,
    col,
    concat_ws,
    count_if,
    get,
    greatest,
    ifnull,
    least,
    length,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    var_samp,
    when,
)

from kinetrace.llm.relations import text_or_empty
from kinetrace.operators.skew import attach
from kinetrace.sources.storage import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_NGRAM_SIZE = 5

# Failing one of these rejects a document regardless of its host. The other rules only affect the host's failure rate.
BASE_RULES = ("too_short", "repetitive")

# Minimum and maximum weight of the prior, as a pseudo-count of documents.
PRIOR_WEIGHT_BOUNDS = (2.0, 1000.0)


class BetaPrior(NamedTuple):
    """Beta prior on a host's failure rate, parameterized by its mean and pseudo-count weight."""

    mean: float
    weight: float

    def shrink(self, n_failures: Column, n_docs: Column) -> Column:
        """Return the posterior mean failure rate."""
        return (n_failures + self.mean * self.weight) / (n_docs + self.weight)


def rule_failure_flags() -> dict[str, Column]:
    """Map each rule name to a boolean column that is true when a ``compute_text_metrics`` row fails the rule."""
    n_words = col("n_words")
    return {
        "too_short": n_words < 10,
        "repetitive": 100 * col("n_repeat_words") > 20 * n_words,
        "odd_word_length": ~col("word_chars").between(3 * n_words, 10 * n_words),
        "many_symbols": 10 * col("n_symbols") > n_words,
        "repeated_lines": 100 * col("n_dup_lines") > 30 * col("n_lines"),
    }


def apply_quality_rules(
    docs: DataFrame, *, origin: str = "source", max_failure_rate: float = 0.5
) -> DataFrame:
    """Evaluate each document on its own text and on its host's failure rate.

    ``origin`` names a column holding a URL or source name. Returns the ``compute_text_metrics`` columns plus
    ``failed_rules``, ``base_failed``, ``host_failure_rate``, ``host_rejected`` and ``kept``. Every input row
    produces one output row and counts once towards its host, even if it is a duplicate or has a null id. A null
    text has no words and therefore fails. A document without a host is evaluated on its text alone.
    """
    metrics = materialize(compute_text_metrics(docs, origin), "text-measures")
    host_rates = compute_host_failure_rates(metrics, max_failure_rate).select(
        "host", "host_failure_rate", "host_rejected"
    )
    rules = rule_failure_flags()
    return (
        attach(metrics, host_rates, ["host"], "left")
        .select(
            *metrics.columns,
            "host_failure_rate",
            ifnull("host_rejected", lit(False)).alias("host_rejected"),
        )
        .withColumn("failed_rules", _true_flag_names(rules))
        .withColumn("base_failed", greatest(*(rules[name] for name in BASE_RULES)))
        .withColumn("kept", ~col("base_failed") & ~col("host_rejected"))
    )


def compute_text_metrics(docs: DataFrame, origin: str = "source") -> DataFrame:
    """Return each row's ``doc_id`` and ``host`` with the metrics used by the quality rules.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines`` (non-blank lines),
    ``n_dup_lines`` (lines that duplicate an earlier one) and ``n_repeat_words`` (words covered by a 5-gram that
    occurs more than once in the text).
    """
    text = text_or_empty()
    tokenized = docs.select(
        "doc_id",
        extract_host(col(origin)).alias("host"),
        regexp_count(text, lit(SYMBOL_PATTERN)).alias("n_symbols"),
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": col("n_symbols"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("words")),
    }
    return tokenized.select(
        "doc_id",
        "host",
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )


def extract_host(origin: Column) -> Column:
    """Extract a URL's lowercase domain, without user info, port or ``www.``. A bare name is treated as the host."""
    pattern = r"^(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"
    return nullif(
        regexp_extract(lower(trim(origin.cast("string"))), pattern, 1), lit("")
    )


def compute_host_failure_rates(
    metrics: DataFrame, max_failure_rate: float = 0.5
) -> DataFrame:
    """Return one row per host with ``n_docs``, smoothed per-rule and overall failure rates, and ``host_rejected``.

    A host is rejected when ``host_failure_rate``, the rate of failing any rule, exceeds ``max_failure_rate``.
    """
    rules = rule_failure_flags()
    failure_flags = {f"{name}_rate": failed for name, failed in rules.items()}
    failure_flags["host_failure_rate"] = greatest(*rules.values())
    counts = [
        F.count("*").alias("n_docs"),
        *(count_if(failed).alias(name) for name, failed in failure_flags.items()),
    ]
    host_counts = materialize(
        metrics.filter(col("host").isNotNull()).groupBy("host").agg(*counts),
        "host-failures",
    )
    priors = fit_priors(host_counts, list(failure_flags))
    rates = host_counts.withColumns(
        {name: prior.shrink(col(name), col("n_docs")) for name, prior in priors.items()}
    )
    return rates.withColumn(
        "host_rejected", col("host_failure_rate") > max_failure_rate
    )


def fit_priors(
    host_counts: DataFrame, failure_count_cols: Sequence[str]
) -> dict[str, BetaPrior]:
    """Fit a beta-binomial model to each column of failure counts out of ``n_docs``, using the method of moments.

    Hosts are weighted equally so that a very large host cannot dominate the prior. The prior's weight is
    derived from the between-host variance that remains after subtracting sampling noise.
    """
    rates = {name: col(name) / col("n_docs") for name in failure_count_cols}
    moments = [
        struct(avg(rate), var_samp(rate)).alias(name) for name, rate in rates.items()
    ]
    sampling_noise, *sample_moments = host_counts.agg(
        avg(1 / col("n_docs")), *moments
    ).first()
    min_weight, max_weight = PRIOR_WEIGHT_BOUNDS

    def fit_prior(mean: float | None, variance: float | None) -> BetaPrior:
        if not variance or sampling_noise == 1:
            return BetaPrior(mean or 0.0, max_weight)
        correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
            1 - sampling_noise
        )
        return BetaPrior(
            mean, max(1 / max(correlation, 1 / (max_weight + 1)) - 1, min_weight)
        )

    return {
        name: fit_prior(*mean_and_variance)
        for name, mean_and_variance in zip(failure_count_cols, sample_moments)
    }


def _true_flag_names(flags: Mapping[str, Column]) -> Column:
    return array_compact(
        array(*(when(flag, lit(name)) for name, flag in flags.items()))
    )


def _evaluate_once(value: Column, func) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once. Inside a lambda it would be recomputed per element."""
    return transform(array(value), func)[0]


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting the n-grams so that duplicates are adjacent."""
    n_ngrams = size(words) - REPEAT_NGRAM_SIZE + 1

    def make_ngram(start: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(words, start, REPEAT_NGRAM_SIZE)).alias("phrase"),
            start.alias("start"),
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["phrase"].isin(
                get(sorted_ngrams, i - 1)["phrase"], get(sorted_ngrams, i + 1)["phrase"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_NGRAM_SIZE)),
        )
        return aggregate(new_word_counts, lit(0), lambda total, count: total + count)

    ngrams = sort_array(transform(sequence(lit(1), n_ngrams), make_ngram))
    return when(
        n_ngrams > 1,
        _evaluate_once(
            _evaluate_once(ngrams, find_duplicate_starts), count_covered_words
        ),
    ).otherwise(0)
