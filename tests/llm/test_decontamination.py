import random
from collections import defaultdict
from hashlib import sha256

from acrewatch.llm import reports
from acrewatch.llm.decontamination import mark_contamination
from tests.llm.corpus import (
    to_arrow_table,
    diff_rows,
    make_documents_df,
    generate_text,
    read_rows,
    collect_tuples,
    extract_words,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def brute_force_contamination(rows, items, ngram_size=10):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = extract_words(text, WORD_PATTERN)
        for start in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            ngram_index[tuple(words[start : start + ngram_size])].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, text, *_ in rows:
        words = extract_words(text, WORD_PATTERN)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), tuple(
            sorted(map(str, matched_ids - {None}))
        ), bool(matched_positions)


def make_benchmark_df(spark, items):
    return spark.createDataFrame(to_arrow_table(items, "item_id"))


def test_report_matches_brute_force_ngram_lookup(spark, corpus):
    expected = [
        (*counts, len(ids), sha256(",".join(ids).encode()).hexdigest(), is_contaminated)
        for *counts, ids, is_contaminated in brute_force_contamination(
            read_rows(corpus), read_rows(corpus, "benchmark")
        )
    ]
    assert any(row[-1] for row in expected)
    assert not diff_rows(
        collect_tuples(
            reports.contamination_report(spark, corpus).drop("longest_match")
        ),
        expected,
    )


def test_handles_dense_overlaps_and_edge_cases_across_shards_and_blocks(spark):
    rng = random.Random(1)

    def make_random_text(max_words: int) -> str:
        return "".join(
            rng.choice("abcA") + rng.choice([" ", ", ", "_"])
            for _ in range(rng.randint(3, max_words))
        )

    rows = [(doc_id, make_random_text(40)) for doc_id in range(80)] + [
        (None, "É x"),
        (3, None),
        (3, "é x"),
        (4, "only null"),
    ]
    items = [(item_id, make_random_text(9)) for item_id in range(25)]
    items += [
        items[0],
        (1, make_random_text(9)),
        (30, items[2][1]),
        (31, None),
        (32, "?!"),
        (33, "É"),
        (None, "only null"),
    ]
    marked = mark_contamination(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, items),
        5,
        shard_bytes=900,
        block_bytes=200,
    )
    actual = collect_tuples(
        marked, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    )
    assert not diff_rows(
        [(*row[:3], tuple(row[3]), row[4]) for row in actual],
        brute_force_contamination(rows, items, 5),
    )


def test_reports_longest_match_offsets_in_document_and_item(spark):
    item_words = [f"w{i}" for i in range(40)]
    rows = [
        (
            1,
            " ".join(
                [
                    "x",
                    "y",
                    *item_words[5:30],
                    "z",
                    *item_words[:9],
                    "z",
                    *item_words[30:],
                ]
            ),
        ),
        (2, generate_text(2, 50)),
    ]
    marked = mark_contamination(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, [(7, " ".join(item_words))]),
    )
    actual = {
        doc_id: [tuple(match.values()) for match in matches]
        for doc_id, matches in collect_tuples(marked, "doc_id", "matches")
    }
    assert actual == {1: [(2, 25, "7", 5), (38, 10, "7", 30)], 2: []}


def test_handles_empty_corpus_or_benchmark(spark, empty_corpus):
    assert collect_tuples(reports.contamination_report(spark, empty_corpus)) == []
    marked = mark_contamination(
        make_documents_df(spark, [(1, "a b"), (2, None)]), make_benchmark_df(spark, [])
    )
    assert sorted(collect_tuples(marked, "n_words", "contaminated", "_words0")) == [
        (0, False, "mine"),
        (2, False, "mine"),
    ]
