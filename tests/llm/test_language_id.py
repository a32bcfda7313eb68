import zlib

import numpy as np
import pyarrow as pa

from acrewatch.llm import reports
from acrewatch.llm.language_id import (
    NGramVectorizer,
    identify_languages,
    filter_known_languages,
    train_languages,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_documents_df,
    generate_text,
    read_rows,
    collect_tuples,
    write_corpus,
)


def test_classifies_held_out_documents_accurately(spark, small):
    labels = {doc_id: lang for doc_id, _, lang, _ in read_rows(small)}
    actual = collect_tuples(reports.language_report(spark, small))
    assert sorted(row[:2] for row in actual) == [
        (i, zlib.crc32(str(i).encode()) % 3 == 1) for i in sorted(labels)
    ]
    assert (
        np.mean(
            [
                labels[doc_id] == predicted
                for doc_id, held_out, predicted, _ in actual
                if held_out
            ]
        )
        > 0.97
    )


def test_handles_edge_cases_and_does_not_leak_held_out_labels(spark, tmp_path):
    rows = [
        (i, generate_text(i, 80, lang), lang)
        for i, lang in enumerate(list(SYLLABLES) * 15)
    ]
    rows = [
        (i, text, "leak" if zlib.crc32(str(i).encode()) % 3 == 1 else lang)
        for i, text, lang in rows
    ]
    actual = collect_tuples(
        reports.language_report(spark, write_corpus(tmp_path, rows + EDGE_CASE_ROWS))
    )
    assert len(actual) == len(rows + EDGE_CASE_ROWS) and all(
        0 <= row[3] <= 1 for row in actual
    )
    predicted = {doc_id: (lang, score) for doc_id, _, lang, score in actual}
    assert [predicted[i][0] for i in range(45)] == list(SYLLABLES) * 15
    assert {predicted[i] for i in (9001, 9002, 9003, 9005)} == {("und", 0)}
    assert {predicted[i][0] for i in (9004, 9006, 9007, 9008)} <= set(SYLLABLES)


def test_handles_ties_long_texts_and_empty_training_data(spark, empty_corpus):
    rows = [
        (1, generate_text(1, 99), "b"),
        (2, generate_text(1, 99), "a"),
        (3, generate_text(3, 99, "east"), "east"),
        (4, "123", "digits"),
    ]
    prototypes = train_languages(make_documents_df(spark, rows))
    assert prototypes.languages == ("a", "b", "east")
    texts = pa.array(
        [
            generate_text(5, 30),
            f"{generate_text(6, 30_000)} {generate_text(7, 90_000, 'east')}",
        ]
    )
    assert prototypes.predict(texts)[0].to_pylist() == ["a", "east"]

    unlabelled_df = make_documents_df(spark, [(1, "text"), (2, "123")])
    empty_prototypes = train_languages(unlabelled_df)
    assert (
        collect_tuples(
            identify_languages(unlabelled_df, empty_prototypes), "lang_pred", "score"
        )
        == [("und", 0)] * 2
    )
    assert collect_tuples(
        filter_known_languages(unlabelled_df, empty_prototypes), "doc_id"
    ) == [(1,)]
    assert collect_tuples(reports.language_report(spark, empty_corpus)) == []


def test_profile_is_sum_of_products_of_rotated_letter_vectors():
    vectorizer = NGramVectorizer(dimensions=128)
    letters = "\0abab\0é\0"
    signs = 1 - 2 * np.unpackbits(
        vectorizer.letter_vectors(np.array(list(map(ord, letters)))), axis=1
    ).astype(int)
    expected = sum(
        a * np.roll(b, 8) * np.roll(c, 16)
        for a, b, c in zip(signs, signs[1:], signs[2:])
    )
    assert (
        vectorizer.profiles(pa.array(["other", "ABab-É", "text"]), np.arange(3))[
            1
        ].tolist()
        == expected.tolist()
    )
