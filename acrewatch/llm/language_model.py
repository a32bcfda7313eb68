"""Score documents with an n-gram language model trained on the same corpus.

The model keeps every n-gram of the training documents, so it grows with the corpus and is never
collected or broadcast. Instead:

1. The corpus is tokenised once, into shards of a few megabytes.
2. Each shard sends its distinct n-grams and their local training counts to the reducers for those keys,
   which sum the counts and respond with the totals. A shard sends each n-gram once, regardless of its
   frequency. Each reducer (``owner``) serves a bounded number of requesters (``asker``). Above that limit,
   intermediate reducers each merge one cluster's requests, forward them to the next tier of an aggregation
   tree, and route the responses back.
3. Each shard builds the part of the :mod:`~acrewatch.llm.backoff_automaton` that its texts can reach, and
   traverses it. The scores are identical to those of the full automaton.

N-grams are identified by 63-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acrewatch.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    mark_run_starts,
    compress_int32,
    decompress_int32,
    mix64,
    numbered,
    run_offsets,
    segment_sums,
)
from acrewatch.llm.backoff_automaton import (
    END_TOKEN,
    Automaton,
    Smoothing,
    extract_ngrams,
)
from acrewatch.llm.frames import (
    split_batches,
    map_batches,
    map_cogroups,
    map_groups,
    generate_unique_ids,
    stored,
    text_or_empty,
)
from acrewatch.llm.words import split_words
from acrewatch.sources.workspace import scratch_folder

_NGRAMS_PER_REDUCER = 1 << 20
_SHARD_SCHEMA = (
    "shard long, doc_ids array<long>, training array<boolean>, token_keys binary, stream binary, "
    "n_tokens long, train_tokens long"
)
_REQUEST_SCHEMA = "owner long, asker long, keys binary, counts binary"
_RESPONSE_SCHEMA = "asker long, owner long, totals binary, known_tokens long"
_SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


class _AggregationTier(NamedTuple):
    """A tier that groups requesters into ``clusters`` of about ``fan_in``, with one reducer per cluster and key range."""

    clusters: int
    ranges: int
    fan_in: int
    count_type: str

    def range_of(self, keys: np.ndarray) -> np.ndarray:
        return ((keys >> 32) * np.uint64(self.ranges) >> 32).view(np.int64)

    def questions(
        self, requester_id: int, cluster_id: int, keys: np.ndarray, counts: np.ndarray
    ) -> tuple:
        """Partition a requester's keys and counts into one request row per reducer. Keys must be in ascending order."""
        reducer_ids = cluster_id * self.ranges + self.range_of(keys)
        offsets = run_offsets(mark_run_starts(reducer_ids))
        payloads = (
            RaggedArray(values, offsets).to_binary()
            for values in (keys, counts.astype(self.count_type))
        )
        return (
            reducer_ids[offsets[:-1]],
            np.full(len(offsets) - 1, requester_id),
            *payloads,
        )


def score_documents(
    docs: DataFrame,
    is_training: Column,
    smoothing: Smoothing = Smoothing(),
    shard_bytes: int = 4 << 20,
    waves: int = 2,
    fan_in: int = 1 << 14,
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, and score the full text of every document.

    Tokens are whitespace-separated words with A-Z lowercased, plus one end token. The output columns are
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` (total training
    tokens), and the text's log10 probability under the unigram model (``base_score``) and the automaton (``score``).

    A null or empty text contains only the end token. Rows where ``is_training`` is null are held out. Duplicate
    rows are each counted and scored, and null IDs are preserved. Without training data, every token is
    unknown and has probability 1. Other columns are ignored, and empty input gives empty output.
    N-grams are shuffled in ``waves`` passes; more passes reduce peak disk usage. ``fan_in`` is the approximate
    maximum number of requesters per reducer. Neither setting affects the result.
    """
    if waves < 1 or fan_in < 2:
        raise ValueError("There must be at least one wave, and a fan-in of at least 2")
    with scratch_folder(docs.sparkSession) as scratch_dir:
        shards_df = stored(
            _tokenise_shards(docs, is_training, shard_bytes), scratch_dir
        )
        stats = shards_df.agg(
            F.count("*"), F.sum("n_tokens"), F.sum("train_tokens")
        ).first()
        n_shards, n_tokens, train_tokens = (total or 0 for total in stats)
        tiers = _plan_aggregation_tiers(
            n_shards, n_tokens * smoothing.order, waves, fan_in
        )
        request_dfs = (
            _build_count_requests(shards_df, smoothing.order, tiers[0], wave, waves)
            for wave in range(waves)
        )
        responses_df = reduce(
            DataFrame.union,
            (_resolve_count_requests(df, tiers, scratch_dir) for df in request_dfs),
        )
        vocab_size = responses_df.agg(F.sum("known_tokens")).first()[0] or 0

        def score_shard(shard_row: pa.Table, responses: pa.Table) -> tuple:
            return _Shard(shard_row, 0, smoothing.order).scores(
                _totals(responses), smoothing, train_tokens, vocab_size
            )

        scores_df = map_cogroups(
            shards_df, "shard", responses_df, "asker", score_shard, _SCORE_SCHEMA
        )
        return stored(
            scores_df.withColumn("train_tokens", F.lit(train_tokens).cast("long"))
        )


def _tokenise_shards(
    docs: DataFrame, is_training: Column, shard_bytes: int
) -> DataFrame:
    def tokenise(batches):
        for shard_id, batch in zip(
            generate_unique_ids(), split_batches(batches, "text", shard_bytes)
        ):
            token_ids, vocabulary = split_words(batch["text"]).numbered()
            token_keys = np.insert(
                RaggedArray.from_binary(vocabulary).hashes(), END_TOKEN, GOLDEN_RATIO_64
            ).astype("<u8")
            train_tokens = token_ids.lengths[
                batch["training"].to_numpy(zero_copy_only=False)
            ].sum()
            doc_columns = batch["doc_id"].to_pylist(), batch["training"].to_pylist()
            row = (
                shard_id,
                *doc_columns,
                token_keys.tobytes(),
                compress_int32(token_ids.values),
                len(token_ids.values),
                train_tokens,
            )
            yield [[value] for value in row]

    columns = (
        F.col("doc_id").cast("long"),
        F.coalesce(is_training, F.lit(False)),
        text_or_empty(),
    )
    return map_batches(
        docs.select(*columns).toDF("doc_id", "training", "text"),
        tokenise,
        _SHARD_SCHEMA,
    )


class _Shard:
    """A deserialized shard and its n-grams. The lowest bit of each entry in ``keys`` is set for unigrams."""

    def __init__(
        self, rows: pa.Table | pa.RecordBatch, row_index: int, order: int
    ) -> None:
        self.doc_ids = rows["doc_ids"][row_index].values
        self.training = rows["training"][row_index].values.to_numpy(
            zero_copy_only=False
        )
        self.stream = decompress_int32(
            rows["stream"][row_index].as_buffer(), rows["n_tokens"][row_index].as_py()
        )
        self.offsets = np.append(0, np.flatnonzero(self.stream == END_TOKEN) + 1)
        self.levels = extract_ngrams(
            self.stream,
            np.frombuffer(rows["token_keys"][row_index].as_py(), "<u8"),
            order,
        )
        self.keys = np.concatenate([level.keys for level in self.levels]) >> 1 << 1
        self.keys[: len(self.levels[0].keys)] |= 1

    def training_counts(self) -> np.ndarray:
        is_training = np.repeat(self.training, np.diff(self.offsets))
        counts = (
            np.bincount(level.ending_at[is_training] + 1, minlength=len(level.keys) + 1)
            for level in self.levels
        )
        return np.concatenate([count[1:] for count in counts]).astype("<u4")

    def scores(
        self,
        totals: np.ndarray,
        smoothing: Smoothing,
        train_tokens: int,
        vocab_size: int,
    ) -> tuple:
        """Score the documents using ``totals``, the corpus-wide counts of this shard's n-grams sorted by key."""
        counts = np.empty(len(self.keys), np.int64)
        counts[np.argsort(self.keys)] = totals
        counts = np.split(
            counts, np.cumsum([len(level.keys) for level in self.levels])[:-1]
        )
        unigram_probs = smoothing.token_probabilities(
            counts[0], train_tokens, vocab_size
        )
        weights = Automaton.build(
            self.levels, counts, unigram_probs, smoothing.prior
        ).traverse(self.stream)
        n_known = segment_sums((counts[0] > 0)[self.stream], self.offsets)
        doc_scores = (
            np.add.reduceat(log_probs, self.offsets[:-1])
            for log_probs in (np.log10(unigram_probs)[self.stream], weights)
        )
        return self.doc_ids, ~self.training, np.diff(self.offsets), n_known, *doc_scores


def _plan_aggregation_tiers(
    n_requesters: int, n_ngrams: int, waves: int, fan_in: int
) -> list[_AggregationTier]:
    """Plan the aggregation tree, from the tier that receives shard requests to the single-cluster root with the totals."""
    tiers = []
    while not tiers or n_requesters > 1:
        n_requesters = max(1, math.ceil(n_requesters / fan_in))
        n_ranges = max(waves, math.ceil(n_ngrams / n_requesters / _NGRAMS_PER_REDUCER))
        tiers.append(
            _AggregationTier(n_requesters, n_ranges, fan_in, "<i8" if tiers else "<u4")
        )
    return tiers


def _build_count_requests(
    shards_df: DataFrame, order: int, tier: _AggregationTier, wave: int, waves: int
) -> DataFrame:
    """Build one request per shard and reducer in this wave, with the keys in the reducer's range and their counts."""

    def build_requests(batches):
        for batch in batches:
            shard_ids = batch["shard"].to_numpy()
            for row_index, cluster_id in enumerate(
                (mix64(shard_ids.view(np.uint64)) % tier.clusters).tolist()
            ):
                shard = _Shard(batch, row_index, order)
                key_indices = np.flatnonzero(tier.range_of(shard.keys) % waves == wave)
                key_indices = key_indices[np.argsort(shard.keys[key_indices])]
                yield tier.questions(
                    shard_ids[row_index],
                    cluster_id,
                    shard.keys[key_indices],
                    shard.training_counts()[key_indices],
                )

    return map_batches(shards_df, build_requests, _REQUEST_SCHEMA)


def _resolve_count_requests(
    requests_df: DataFrame, tiers: Sequence[_AggregationTier], output_dir: str
) -> DataFrame:
    """Compute and materialize the ``totals`` for each request's keys. ``known_tokens`` sums to the vocabulary size."""
    tier, *upper_tiers = tiers

    def sum_counts(requests: pa.RecordBatch, key_indices: np.ndarray) -> np.ndarray:
        return np.bincount(
            key_indices,
            RaggedArray.from_binary(requests["counts"], tier.count_type).values,
        ).astype("<i8")

    def resolve_at_root(requests: pa.RecordBatch):
        key_indices, keys = numbered(_keys(requests).values)
        totals = sum_counts(requests, key_indices)
        yield _build_responses(
            requests, totals[key_indices], np.count_nonzero(totals[keys & 1 == 1])
        )

    def merge_requests(batch: pa.RecordBatch):
        for start, end in pairwise(
            run_offsets(mark_run_starts(batch["owner"].to_numpy()))
        ):
            requests = batch[start:end]
            reducer_id = batch["owner"][start].as_py()
            keys, key_indices = np.unique(_keys(requests).values, return_inverse=True)
            yield upper_tiers[0].questions(
                reducer_id,
                reducer_id // tier.ranges // tier.fan_in,
                keys,
                sum_counts(requests, key_indices),
            )

    def route_responses(requests: pa.Table, responses: pa.Table) -> tuple:
        _, key_indices = np.unique(_keys(requests).values, return_inverse=True)
        return _build_responses(
            requests,
            _totals(responses)[key_indices],
            responses["known_tokens"].to_numpy().sum(),
        )

    if not upper_tiers:
        return stored(
            map_groups(
                requests_df,
                "owner",
                "keys",
                resolve_at_root,
                _RESPONSE_SCHEMA,
                _NGRAMS_PER_REDUCER,
            ),
            output_dir,
        )
    with scratch_folder(requests_df.sparkSession) as scratch_dir:
        requests_df = stored(requests_df, scratch_dir)
        merged_df = map_groups(
            requests_df,
            "owner",
            "keys",
            merge_requests,
            _REQUEST_SCHEMA,
            _NGRAMS_PER_REDUCER,
        )
        responses_df = _resolve_count_requests(merged_df, upper_tiers, scratch_dir)
        return stored(
            map_cogroups(
                requests_df,
                "owner",
                responses_df,
                "asker",
                route_responses,
                _RESPONSE_SCHEMA,
            ),
            output_dir,
        )


def _keys(requests: pa.Table | pa.RecordBatch) -> RaggedArray:
    return RaggedArray.from_binary(requests["keys"], "<u8")


def _build_responses(
    requests: pa.Table | pa.RecordBatch, totals: np.ndarray, known_tokens: int
) -> tuple:
    """Build one response row per request. Only the first row carries the ``known_tokens`` count."""
    payloads = RaggedArray(totals, _keys(requests).offsets).to_binary()
    return (
        requests["asker"].to_numpy(),
        requests["owner"].to_numpy(),
        payloads,
        np.pad([known_tokens], (0, len(requests) - 1)),
    )


def _totals(responses: pa.Table) -> np.ndarray:
    """Decode the totals from one requester's responses, in key order."""
    return RaggedArray.from_binary(responses.sort_by("owner")["totals"], "<i8").values
