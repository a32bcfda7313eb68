import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from acrewatch.llm import reports
from acrewatch.llm.quality import (
    fit_prior,
    evaluate_documents,
    compute_quality_metrics,
    url_host,
)
from tests.llm.corpus import (
    diff_rows,
    make_documents_df,
    generate_text,
    read_rows,
    collect_tuples,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force_quality_measures(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = len(re.findall(r"[#*$%&|<>]", text)), len(
        words
    ) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_report_matches_brute_force(spark, corpus):
    actual = collect_tuples(
        reports.quality_report(spark, corpus), "doc_id", *MEASURES, "kept"
    )
    expected = [
        (doc_id, *brute_force_quality_measures(text or ""))
        for doc_id, text, *_ in read_rows(corpus)
    ]
    assert not diff_rows(actual, [(*row, not row[-1]) for row in expected])


def test_computes_expected_metrics_without_python_udfs_or_shuffle(spark):
    docs_df = spark.range(1).select(
        F.concat(F.lit("a b c\n \n \na b c\nA b c 🙂#<"), "id").alias("text")
    )
    metrics_df = compute_quality_metrics(docs_df)
    assert collect_tuples(metrics_df, *MEASURES) == [(10, 13, 2, 1, 6, True)]
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        metrics_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_rejects_all_pages_of_spam_host_but_shrinks_small_host_rate_toward_prior(spark):
    good, bad = generate_text(1, 60), "too short"
    pages = {f"fair{i}": [good] * 18 + [bad] * 2 for i in range(20)}
    pages |= {
        "spam": [good] * 4 + [bad] * 36,
        "small": [good, bad, bad],
        None: [good] + [bad] * 30,
    }
    rows = [(0, text, None, host) for host, texts in pages.items() for text in texts]
    evaluated_df = evaluate_documents(make_documents_df(spark, rows), F.col("source"))
    actual = collect_tuples(evaluated_df, "host", "base_failed", "kept", "host_rate")
    assert len(actual) == len(rows)
    assert {host for host, failed, kept, _ in actual if kept == failed} == {"spam"}
    rates = {host: rate for host, _, _, rate in actual}
    assert (
        rates[None] is None
        and 0.1 < rates["fair0"] < rates["small"] < 0.5 < rates["spam"] < 0.9
    )


def test_warnings_reject_documents_only_when_host_warning_rate_is_high(spark):
    warning_texts = {
        "symbols": generate_text(1, 60) + " <#|#>" * 2,
        "duplicate_lines": generate_text(2, 60) + "\nhome" * 3,
        "word_length": " ".join(f"unpronounceable{i}" for i in range(60)),
    }
    pages = {
        f"fair{i}": [generate_text(3, 60)] * 17 + list(warning_texts.values())
        for i in range(8)
    }
    pages |= {
        name: [text] * 18 + [generate_text(3, 60)] * 2
        for name, text in warning_texts.items()
    }
    rows = [(0, text, None, host) for host, texts in pages.items() for text in texts]
    evaluated_df = evaluate_documents(
        make_documents_df(spark, rows), F.col("source"), carry=["text"]
    )
    actual = collect_tuples(
        evaluated_df, "host", "host_reasons", "kept", "text", "warnings"
    )
    expected = {
        (host, host, False) if host in warning_texts else (host, "", True)
        for host in pages
    }
    assert {row[:3] for row in actual} == expected
    assert all(
        warnings == [name for name in warning_texts if warning_texts[name] == text]
        for *_, text, warnings in actual
    )


def test_fit_prior_recovers_beta_distribution_parameters(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 200, 5000)
    hosts = pa.table(
        {
            "documents": doc_counts,
            "failures": rng.binomial(doc_counts, rng.beta(2, 8, len(doc_counts))),
        }
    )
    assert fit_prior(spark.createDataFrame(hosts)) == pytest.approx(
        (0.2, 1 / 11), rel=0.06
    )
    assert fit_prior(spark.createDataFrame(hosts[:1])).dispersion == 0


def test_extracts_url_host_and_handles_empty_input(spark, empty_corpus):
    host_cols = [
        url_host(F.lit(url)).alias(url[:2])
        for url in ("https://WWW.Example.org/a?b", "no url")
    ]
    assert collect_tuples(spark.range(1).select(*host_cols)) == [("example.org", None)]
    assert collect_tuples(reports.quality_report(spark, empty_corpus)) == []
