import random
from itertools import combinations

import numpy as np
import pytest

from acrewatch.llm import reports
from acrewatch.llm.arrays import RaggedArray
from acrewatch.llm.hyperminhash import HyperMinHash
from acrewatch.llm.near_duplicates import near_duplicate_groups
from acrewatch.llm.panels import SimilarityConfig
from tests.llm.corpus import (
    diff_rows,
    make_documents_df,
    generate_text,
    read_rows,
    collect_tuples,
    extract_words,
)


def brute_force_near_duplicates(rows):
    shingle_sets = []
    for _, text, *_ in rows:
        words = extract_words(text)
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
            if words
            else set()
        )
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    for row, shingles, label in zip(rows, shingle_sets, labels):
        min_id = min(
            (
                r[0]
                for r, other in zip(rows, labels)
                if other == label and r[0] is not None
            ),
            default=None,
        )
        yield row[0], len(shingles), min_id, row[0] == min_id


def mutate_text(text: str, seed: object, n_changes: int) -> str:
    words = text.split()
    for i in random.Random(str(seed)).sample(range(len(words)), n_changes):
        words[i] = f"new{seed}x{i}"
    return " ".join(words)


def test_report_matches_brute_force(spark, corpus):
    assert not diff_rows(
        collect_tuples(reports.near_duplicate_report(spark, corpus)),
        brute_force_near_duplicates(read_rows(corpus)),
    )


def test_handles_large_groups_near_misses_chains_and_boilerplate_with_small_blocks(
    spark,
):
    chain = generate_text("chain", 400).split()
    boilerplate = generate_text("boilerplate", 80)
    texts = [mutate_text(generate_text("hot", 150), seed, 1) for seed in range(150)]
    texts += [
        mutate_text(generate_text("misses", 100), seed, 1 + seed % 3)
        for seed in range(60)
    ]
    texts += [" ".join(chain[start : start + 104]) for start in range(0, 290, 10)]
    texts += [f"{boilerplate} {generate_text(seed, 30)}" for seed in range(80)]
    texts += [mutate_text(text, "twin", 2) for text in texts[-10:]]
    # Pairs with Jaccard similarity 3/4 (exactly the threshold) and 2/3, plus texts shorter than one shingle.
    texts += [
        "a b c d e f g",
        "A B C D E F G h",
        "k l m n o p",
        "k l m n o p q",
        "x y",
        " X\ty ",
        "x y z",
        "É",
        "é",
    ]
    ids = random.Random(0).sample(range(10_000), len(texts))
    rows = [*zip(ids, texts), (None, texts[0])]
    groups_df = near_duplicate_groups(
        make_documents_df(spark, rows),
        SimilarityConfig(block_weight=12_000, crowded_blocks=2),
    )
    assert not diff_rows(
        collect_tuples(groups_df.drop("key")), brute_force_near_duplicates(rows)
    )


def test_empty_input_returns_no_rows(spark, empty_corpus):
    assert collect_tuples(reports.near_duplicate_report(spark, empty_corpus)) == []


def test_register_encodes_leading_zero_count_and_mantissa():
    min_hash = 0b0001_1010101010_1 << 49
    hash_sets = RaggedArray(np.array([min_hash, 1 << 63], np.uint64), np.array([0, 2]))
    assert HyperMinHash().registers(hash_sets).tolist() == [
        [(3 + 1) << 10 | 0b1010101010] + [0] * 127
    ]


def sketch_pairs(n_pairs: int, size: int, overlap: int):
    hashes = np.random.default_rng(size).integers(
        2**64, size=(n_pairs, 2 * size - overlap), dtype=np.uint64
    )
    return (
        HyperMinHash().registers(RaggedArray.from_rows(part))
        for part in (hashes[:, :size], hashes[:, -size:])
    )


@pytest.mark.parametrize("size", [7, 70, 700])
def test_pairs_at_threshold_share_lsh_band_and_meet_estimate_lower_bound(size):
    sketch, (a, b), sizes = (
        HyperMinHash(),
        sketch_pairs(2000, size, size * 6 // 7),
        np.full(2000, size),
    )
    estimates = sketch.similarity(a, b, sizes, sizes)
    assert (sketch.band_keys(a) == sketch.band_keys(b)).any(axis=1).all()
    assert estimates.mean() == pytest.approx(0.75, abs=0.005)
    assert estimates.min() >= sketch.lowest_estimate(0.75)


def test_disjoint_sets_collide_at_expected_rate():
    a, b = sketch_pairs(6000, 500, 0)
    expected = HyperMinHash().chance_collisions(np.array([500]), np.array([500]))[0]
    assert ((a == b) & (a != 0)).sum(axis=1).mean() == pytest.approx(expected, rel=0.25)
