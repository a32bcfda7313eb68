import random
import zlib
from collections import Counter
from math import log10, sqrt

import pytest
from pyspark.sql import functions as F

from acrewatch.llm import reports
from acrewatch.llm.backoff_automaton import Smoothing
from acrewatch.llm.language_model import _plan_aggregation_tiers, score_documents
from tests.llm.corpus import make_documents_df, read_rows, collect_tuples, extract_words

START, END = "\tstart", "\tend"


class ReferenceModel:
    """Reference n-gram model that applies the smoothing formula directly to counts, without an automaton."""

    def __init__(self, texts, smoothing):
        self.smoothing = smoothing
        self.counts = Counter()
        self.histories = Counter()
        for text in texts:
            for history, token in self.steps(text):
                for start in range(len(history) + 1):
                    self.counts[history[start:], token] += 1
                    self.histories[history[start:]] += 1
        self.vocabulary = [token for history, token in self.counts if not history]

    def steps(self, text):
        tokens = (START, *extract_words(text), END)
        return [
            (tokens[max(i - self.smoothing.order + 1, 0) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def probability(self, history, token):
        count = self.counts[history, token]
        history_count = self.histories[history]
        if not history:
            return (count + 0.1) / (history_count + 0.1 * (len(self.vocabulary) + 1))
        prior_mass = self.smoothing.prior * sqrt(history_count + 1)
        return (count + prior_mass * self.probability(history[1:], token)) / (
            history_count + prior_mass
        )

    def row(self, text):
        ngrams = self.steps(text)
        n_known = sum(self.counts[(), token] > 0 for _, token in ngrams)
        base_score = sum(log10(self.probability((), token)) for _, token in ngrams)
        return (
            len(ngrams),
            n_known,
            self.histories[()],
            base_score,
            sum(log10(self.probability(*ngram)) for ngram in ngrams),
        )


def assert_matches_reference_model(scores_df, rows, is_held_out, smoothing):
    model = ReferenceModel(
        [text for doc_id, text, *_ in rows if not is_held_out(doc_id)], smoothing
    )
    expected = [
        (doc_id, is_held_out(doc_id), *model.row(text)) for doc_id, text, *_ in rows
    ]
    actual = collect_tuples(
        scores_df,
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )
    actual, expected = (
        sorted(results, key=lambda row: (str(row[0]), row[-1]))
        for results in (actual, expected)
    )
    for row, expected_row in zip(actual, expected, strict=True):
        assert row[:5] == expected_row[:5] and row[5:] == pytest.approx(
            expected_row[5:], rel=1e-9
        )
    return model


def test_report_matches_reference_model(spark, corpus):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 10 == 0

    assert_matches_reference_model(
        reports.language_model_report(spark, corpus),
        read_rows(corpus),
        is_held_out,
        Smoothing(),
    )


@pytest.mark.parametrize("order", [1, 4])
def test_sharded_scores_match_reference_and_probabilities_sum_to_one(spark, order):
    rng = random.Random(order)
    smoothing = Smoothing(order, prior=1.0)
    rows = [
        (i, " ".join(rng.choices("abcde" if i % 4 else "abcxyz", k=rng.randint(0, 90))))
        for i in range(60)
    ]
    scores_df = score_documents(
        make_documents_df(spark, rows),
        F.col("doc_id") % 4 != 0,
        smoothing,
        shard_bytes=700,
        waves=3,
    )
    model = assert_matches_reference_model(
        scores_df, rows, lambda doc_id: doc_id % 4 == 0, smoothing
    )
    for history, _ in model.steps("a b x a a"):
        assert sum(
            model.probability(history, token)
            for token in [*model.vocabulary, "unknown"]
        ) == pytest.approx(1)


def test_three_tier_aggregation_produces_global_counts(spark):
    rng, smoothing = random.Random(0), Smoothing(3)
    rows = [
        (i, " ".join(rng.choices("abcdef"[: 2 + i % 5], k=40)) + f" only{i % 9}")
        for i in range(20)
    ]
    rows.append((20, None))
    assert [
        tier.clusters for tier in _plan_aggregation_tiers(len(rows), 1000, 2, 3)
    ] == [7, 3, 1]
    scores_df = score_documents(
        make_documents_df(spark, rows),
        F.col("doc_id") % 4 != 0,
        smoothing,
        shard_bytes=1,
        fan_in=3,
    )
    assert_matches_reference_model(
        scores_df, rows, lambda doc_id: doc_id % 4 == 0, smoothing
    )


def test_outperforms_unigram_baseline_on_held_out_documents(spark, small):
    held_out_df = reports.language_model_report(spark, small).where("held_out")
    score, base_score = held_out_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert base_score < score < 0


def test_handles_empty_training_data_and_empty_input(spark, empty_corpus):
    scores_df = score_documents(make_documents_df(spark, [(1, "a b")]), F.lit(None))
    assert collect_tuples(
        scores_df, "held_out", "n_tokens", "n_known", "train_tokens", "score"
    ) == [(True, 3, 0, 0, 0)]
    assert collect_tuples(reports.language_model_report(spark, empty_corpus)) == []
