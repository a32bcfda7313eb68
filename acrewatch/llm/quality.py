"""Document-level quality rules and host-level quality filtering.

If a host mostly serves low-quality documents, all of its documents are rejected. Its failure rate for each rule
is first shrunk towards the corpus rate, using a beta prior fitted to all hosts, so a few bad pages have little effect.
Only native Spark expressions are used, and document text is never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acrewatch.llm.frames import let, unique_column_name, stored, text_or_empty
from acrewatch.session import task_count

# Words are delimited by ASCII whitespace. Symbols are characters typical of markup and code.
_SPACE = r"[\x20\x09-\x0D]"
_WORD_CHARACTER = r"[^\x20\x09-\x0D]"
_SYMBOLS = "#*$%&|<>"
_REPEAT_WORDS = 3
_POSITION_MASK = (1 << 31) - 1
_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_WARNINGS = ("symbols", "duplicate_lines", "word_length")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document and host quality checks.

    A document fails if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent`` of its
    words are in repeated trigrams.

    Three soft rules produce warnings, which count only against the host: a symbol-to-word ratio above
    ``max_symbol_percent``, a share of duplicate lines above ``max_duplicate_line_percent``, and a mean word
    length outside ``word_length``. A host fails if its shrunk rate of failures, or of any one warning type,
    exceeds both ``max_host_rate`` and the corpus-wide rate.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_host_rate: float = 0.5
    max_symbol_percent: int = 10
    max_duplicate_line_percent: int = 30
    word_length: tuple[int, int] = (3, 10)


class BetaPrior(NamedTuple):
    """Beta prior on host failure rates, parameterized by mean and dispersion ``1 / (alpha + beta + 1)``."""

    mean: float
    dispersion: float

    def shrunk_rate(self, failures: Column, documents: Column) -> Column:
        """Return the posterior mean failure rate. With zero dispersion, every host gets the prior mean."""
        data_weight = self.dispersion
        prior_weight = 1 - self.dispersion
        return (data_weight * failures + prior_weight * self.mean) / (
            data_weight * documents + prior_weight
        )


def url_host(url: Column) -> Column:
    """Return the URL's lowercase host without a leading ``www.``, or null if it has no host."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def compute_quality_metrics(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add or replace the full-text quality metrics and ``base_failed``. Null text gets zero metrics and fails.

    - ``n_words`` and ``word_chars``: number of words and total code points in those words.
    - ``n_symbols``: number of characters typical of markup and code.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by a trigram that occurs more than once in the text.
    - ``warnings``: any of ``symbols``, ``duplicate_lines`` and ``word_length``; empty if there are no words.
    """
    text = text_or_empty()
    metrics_col = unique_column_name(docs, "measures")

    def build_metrics(words: Column, lines: Column) -> Column:
        values = (
            F.size(words),
            F.length(F.array_join(words, "")),
            F.regexp_count(text, F.lit(f"[{_SYMBOLS}]")),
            F.size(lines) - F.size(F.array_distinct(lines)),
            _count_repeated_words(words),
            F.size(lines),
        )
        return F.struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip((*_METRIC_COLUMNS, "n_lines"), values)
            )
        )

    # Explode a single-element array so the metrics are evaluated once and reused by later expressions.
    words = F.array_remove(F.split(text, f"{_SPACE}+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_CHARACTER))
    metrics_df = docs.withColumn(
        metrics_col,
        F.explode_outer(F.zip_with(F.array(words), F.array(lines), build_metrics)),
    )
    metrics = F.col(metrics_col)
    failed = (metrics.n_words < rules.min_words) | (
        100 * metrics.n_repeat_words > rules.max_repeat_percent * metrics.n_words
    )
    columns = {name: metrics[name] for name in _METRIC_COLUMNS} | {
        "base_failed": failed,
        "warnings": _build_warnings(metrics, rules),
    }
    return metrics_df.withColumns(columns).drop(metrics_col)


def _build_warnings(metrics: Column, rules: QualityRules) -> Column:
    violations = (
        100 * metrics.n_symbols > rules.max_symbol_percent * metrics.n_words,
        100 * metrics.n_dup_lines > rules.max_duplicate_line_percent * metrics.n_lines,
        ~metrics.word_chars.between(
            *(length * metrics.n_words for length in rules.word_length)
        ),
    )
    return F.array_compact(F.array(*map(F.when, violations, _WARNINGS)))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Sorting keeps the cost per word roughly constant regardless of text length. Integers sort much faster
    than strings, so trigrams are first sorted as packed values, with a hash in the high bits and the
    position in the low bits. Only trigrams that share a hash are then compared as strings.
    """
    n_ngrams = F.size(words) - _REPEAT_WORDS + 1

    def get_ngram(pos: Column) -> list[Column]:
        return [words[pos + offset] for offset in range(_REPEAT_WORDS)]

    def resolve_ngram(packed: Column) -> Column:
        pos = packed.bitwiseAND(_POSITION_MASK).cast("int")
        return F.struct(F.concat_ws(" ", *get_ngram(pos)).alias("run"), pos.alias("at"))

    positions = F.sequence(F.lit(0), n_ngrams - 1)
    hashes = F.transform(
        positions,
        lambda pos: F.xxhash64(*get_ngram(pos)).bitwiseAND(~_POSITION_MASK) + pos,
    )
    candidates = F.array_distinct(
        _find_duplicates_by_key(
            hashes, lambda packed: packed.bitwiseAND(~_POSITION_MASK)
        )
    )
    repeats = _find_duplicates_by_key(
        F.transform(candidates, resolve_ngram), lambda candidate: candidate.run
    )
    covered = F.transform(
        repeats, lambda repeat: F.sequence(repeat.at, repeat.at + _REPEAT_WORDS - 1)
    )
    return F.when(n_ngrams > 1, F.size(F.array_distinct(F.flatten(covered)))).otherwise(
        0
    )


def _find_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items that share a key with an adjacent item after sorting. An item may appear twice."""

    def find_adjacent_duplicates(sorted_items: Column) -> Column:
        next_items = F.slice(sorted_items, 2, F.size(sorted_items))
        pairs = F.zip_with(
            sorted_items,
            next_items,
            lambda a, b: F.when(key(a) == key(b), F.array(a, b)),
        )
        return F.flatten(F.filter(pairs, lambda pair: pair.isNotNull()))

    return let(F.sort_array(items), find_adjacent_duplicates)


def fit_prior(hosts: DataFrame, count_col: str = "failures") -> BetaPrior:
    """Fit a beta prior to the per-host ``documents`` and ``count_col``, using Kleinman's (1973) method of moments.

    The prior's effective sample size is at least one document. Dispersion is 0 if the variation between
    hosts is within sampling noise, or if there is too little data to estimate it.
    """
    n = F.col("documents").cast("double")
    failures = F.col(count_col).cast("double")
    aggs = (
        F.count("*"),
        F.sum(n),
        F.sum(n * n),
        F.sum(failures),
        F.sum(failures * failures / n),
    )
    n_hosts, n_docs, sum_sq_docs, n_failures, weighted_sq_rates = hosts.agg(
        *aggs
    ).first()
    if not n_hosts:
        return BetaPrior(0.0, 0.0)
    mean = n_failures / n_docs
    variance = mean * (1 - mean)
    denominator = n_docs - sum_sq_docs / n_docs - (n_hosts - 1)
    if variance == 0 or n_hosts == 1 or denominator <= 0:
        return BetaPrior(mean, 0.0)
    excess = (weighted_sq_rates - n_docs * mean**2) / variance - (n_hosts - 1)
    return BetaPrior(mean, min(max(excess / denominator, 0.0), 0.5))


def evaluate_hosts(
    metrics_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate document quality metrics by ``host`` and flag the hosts that fail.

    Returns per-host counts of ``documents``, ``failures`` and each warning; ``host_rate``, the shrunk failure
    rate; ``host_reasons``, the comma-separated names of the counts whose rate is too high; and ``host_failed``.
    """
    conditions = {"failures": F.col("base_failed")} | {
        name: F.array_contains("warnings", name) for name in _WARNINGS
    }
    aggs = F.count("*").alias("documents"), *(
        F.count_if(condition).alias(name) for name, condition in conditions.items()
    )
    hosts = stored(
        metrics_df.where(F.col("host").isNotNull()).groupBy("host").agg(*aggs)
    )
    priors = {name: fit_prior(hosts, name) for name in conditions}
    rates = {
        name: prior.shrunk_rate(F.col(name), F.col("documents"))
        for name, prior in priors.items()
    }
    violations = (
        F.when(rates[name] > max(rules.max_host_rate, priors[name].mean), name)
        for name in conditions
    )
    reasons = F.concat_ws(",", *violations)
    return hosts.withColumns(
        {
            "host_rate": rates["failures"],
            "host_reasons": reasons,
            "host_failed": reasons != "",
        }
    )


def evaluate_documents(
    docs: DataFrame,
    host: Column,
    rules: QualityRules = QualityRules(),
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's ``carry`` columns, quality metrics, ``kept``, ``warnings``, ``host`` and host results.

    A document is kept unless it fails a rule or its host fails. If the host is null, only document rules apply.
    Duplicate rows are each counted and returned. Other columns are ignored. Empty input gives empty output.
    """
    metrics_df = compute_quality_metrics(
        docs.withColumn("host", host.cast("string")), rules
    )
    base_cols = list(dict.fromkeys([*carry, *_METRIC_COLUMNS, "base_failed"]))
    extra_cols = [name for name in ("warnings", "host") if name not in base_cols]
    # Salt the join key to spread rows across shuffle partitions. Replicate host results only for salts in use.
    salt_col = unique_column_name(metrics_df, "salt")
    result_col = unique_column_name(metrics_df, "verdict")
    salt = F.pmod(
        F.xxhash64(F.monotonically_increasing_id()), 4 * task_count(docs.sparkSession)
    )
    salted = stored(metrics_df.select(*base_cols, *extra_cols, salt.alias(salt_col)))
    hosts = evaluate_hosts(salted, rules)

    host_results = hosts.select(
        "host", F.struct("host_rate", "host_failed", "host_reasons").alias(result_col)
    )
    salted_results = (
        salted.select("host", salt_col).distinct().join(host_results, "host")
    )
    result = F.col(result_col)
    host_failed = F.coalesce(result.host_failed, F.lit(False))
    host_cols = {
        "host_rate": result.host_rate,
        "host_failed": host_failed,
        "host_reasons": result.host_reasons,
    }
    joined = salted.join(salted_results, ["host", salt_col], "left").withColumns(
        host_cols
    )
    return joined.select(
        *base_cols,
        (~F.col("base_failed") & ~host_failed).alias("kept"),
        *extra_cols,
        *host_cols,
    )
