import random
import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from acrewatch.llm import bwt, reports
from acrewatch.llm.arrays import RaggedArray
from acrewatch.llm.repeated_passages import mark_repeated_passages
from acrewatch.llm.suffix_array import suffix_array
from tests.llm.corpus import (
    diff_rows,
    make_documents_df,
    generate_text,
    read_rows,
    collect_tuples,
)

STRINGS = st.lists(
    st.lists(st.sampled_from([0, 1, 255]), max_size=40).map(bytes),
    min_size=1,
    max_size=6,
)


def brute_force_repeated_passages(rows, length):
    """Yield the document ID, UTF-8 bytes, removed spans and retained segments for each row."""
    seen, spans_by_doc = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda row: (row[0] is None, row[0])
    ):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - length + 1):
            if data[offset : offset + length] in seen:
                removal_mask[offset : offset + length] = b"x" * length
            seen.add(data[offset : offset + length])
        spans_by_doc[doc_id, text] = [
            match.span() for match in re.finditer(b"x+", removal_mask)
        ]
    for doc_id, text, *_ in rows:
        data, spans = (text or "").encode(), spans_by_doc[doc_id, text]
        bounds = [0, *(bound for span in spans for bound in span), len(data)]
        yield doc_id, data, tuple(spans), [
            data[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        ]


def test_report_matches_brute_force(spark, corpus):
    expected = [
        (
            doc_id,
            len(data),
            len(data) - sum(map(len, parts)),
            len(spans),
            sha256(b"".join(parts)).hexdigest(),
        )
        for doc_id, data, spans, parts in brute_force_repeated_passages(
            read_rows(corpus), 100
        )
    ]
    assert not diff_rows(
        collect_tuples(reports.repeated_passage_report(spark, corpus)), expected
    )


def test_multilevel_salted_merges_handle_frequent_passages_and_lines(spark):
    passage = generate_text("passage", 20)
    line = "a line of 21 letters."
    rng = random.Random(0)
    texts = [
        f"{generate_text(seed, 9, 'east')} {passage} {generate_text(-seed, 9, 'east')}"
        for seed in range(1, 40)
    ]
    texts += [
        f"{generate_text(seed, 9)}{line}{generate_text(-seed, 9)}"
        for seed in range(1, 40)
    ]
    texts += [
        generate_text("pieces", 2000),
        "shifted " + generate_text("pieces", 2000),
        "z" * 31,
        "z" * 30,
        "y" * 32,
    ]
    # These texts would contain a duplicate window only if windows crossed document boundaries.
    texts += [
        "0123456789ABCDEF",
        "GHIJKLMNOPQRSTUV",
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
    ]
    rows = [
        *zip(sorted(rng.sample(range(-500, 500), len(texts))), texts),
        (None, passage),
    ]
    marked_df = mark_repeated_passages(
        make_documents_df(spark, rows), length=31, copies_per_merge=8, shards=3
    )
    actual = [
        (doc_id, tuple((span["start"], span["end"]) for span in spans), *rest)
        for doc_id, spans, *rest in collect_tuples(
            marked_df, "doc_id", "spans", "kept_bytes", "kept_text", "_key0"
        )
    ]
    expected = [
        (
            doc_id,
            spans,
            b"".join(parts),
            "".join(part.decode(errors="ignore") for part in parts),
            "mine",
        )
        for doc_id, _, spans, parts in brute_force_repeated_passages(rows, 31)
    ]
    assert not diff_rows(actual, expected)


def test_handles_empty_input_and_rejects_too_short_window_length(spark, empty_corpus):
    assert collect_tuples(reports.repeated_passage_report(spark, empty_corpus)) == []
    with pytest.raises(ValueError, match="at least"):
        mark_repeated_passages(make_documents_df(spark, []), length=3)


def sorted_suffixes(strings):
    """Return sorted (suffix, position) pairs, counting one extra position for each string's terminator."""
    suffixes = [
        string[start:] for string in strings for start in range(len(string) + 1)
    ]
    return sorted((suffix, position) for position, suffix in enumerate(suffixes))


@given(STRINGS)
def test_suffix_array_matches_naive_sort(strings):
    symbols = np.array(
        [symbol for string in strings for symbol in [*(byte + 1 for byte in string), 0]]
    )
    assert suffix_array(symbols).tolist() == [
        position for _, position in sorted_suffixes(strings)
    ]
    assert suffix_array(symbols << 50).tolist() == suffix_array(symbols).tolist()


@given(STRINGS)
def test_merged_bwt_shards_match_bwt_of_all_strings(strings):
    all_strings = RaggedArray.from_binary(pa.array(strings))
    offsets = all_strings.starts + np.arange(len(all_strings))
    shards = [
        bwt.transform(all_strings.take([row]), offsets[[row]])
        for row in range(len(all_strings))
    ]
    merged = bwt.merge([shard.symbols for shard in shards], 56)
    expected = sorted_suffixes(strings)
    symbols, positions = (
        np.concatenate(column)[merged.rows].tolist() for column in zip(*shards)
    )
    assert (symbols, positions) == (
        bwt.transform(all_strings, offsets).symbols.tolist(),
        [position for _, position in expected],
    )
    for (previous, _), (suffix, _), prefix_length in zip(
        expected, expected[1:], merged.common_prefix[1:]
    ):
        assert prefix_length == max(
            depth for depth in (0, 7, 14, 28, 56) if previous[:depth] == suffix[:depth]
        )
