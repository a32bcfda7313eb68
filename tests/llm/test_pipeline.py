import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from acrewatch.llm import reports
from acrewatch.llm.frames import stored
from acrewatch.llm.prefix_bpe import Encoder
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    collect_tuples,
    write_corpus,
)

PASSAGE = generate_text("passage", 60)
QUESTION = generate_text("question", 14)
SYNTHETIC_ROWS = [
    *((doc_id, generate_text(doc_id, 120), "north") for doc_id in range(10)),
    (10, "0000 1111 2222 ----", "north"),
    (11, "qwfp zxcd gmbt wqzx pfgd", None),
    (12, generate_text(1, 120), "north"),
    (13, generate_text(2, 120) + " koka", "north"),
    (14, f"{generate_text(14, 100)}({PASSAGE})", "north"),
    (15, f"{generate_text(15, 100)}[{PASSAGE}]", "north"),
    (16, f"{generate_text(16, 100)} {QUESTION.upper()}", "north"),
]


def test_removes_injected_defects_and_preserves_clean_documents(spark, tmp_path):
    result_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, SYNTHETIC_ROWS, [(1, QUESTION)])
    )
    actual = sorted(
        collect_tuples(result_df, "doc_id", "text", "n_chars", "round_trip", "ids")
    )
    expected = [row[:2] for row in (*SYNTHETIC_ROWS[:10], SYNTHETIC_ROWS[14])] + [
        (15, f"{generate_text(15, 100)}[]")
    ]
    assert [row[:4] for row in actual] == [
        (doc_id, text, len(text), True) for doc_id, text in expected
    ]
    vocabulary = Encoder.from_rank_file(
        reports.resolve_tokenizer_path(reports.RANK_FILE)
    ).vocabulary
    assert (
        b"".join(
            vocabulary.take(np.frombuffer(actual[-1][4], "<u4")).to_pylist()
        ).decode()
        == expected[-1][1]
    )


def test_stages_handle_edge_cases_and_preserve_conflicting_columns(spark, tmp_path):
    data_dir, docs_df = write_corpus(tmp_path, [], [(1, QUESTION)]), make_documents_df(
        spark, SYNTHETIC_ROWS + EDGE_CASE_ROWS
    )
    input_dtypes = docs_df.dtypes
    ids = [row[0] for row in SYNTHETIC_ROWS + EDGE_CASE_ROWS]
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes and set(
            collect_tuples(docs_df, *CONFLICTING_COLUMNS)
        ) == {("mine",) * len(CONFLICTING_COLUMNS)}
        docs_df, dropped_ids[name] = stored(stage(spark, docs_df, data_dir)), ids
        ids = [doc_id for (doc_id,) in collect_tuples(docs_df, "doc_id")]
        for doc_id in ids:
            dropped_ids[name].remove(doc_id)
    assert dropped_ids["language_id"] == [
        10,
        11,
        9001,
        9002,
        9003,
        9004,
        9005,
        9006,
        9008,
        9009,
        None,
    ]
    assert sorted(dropped_ids["near_dedup"]) == [12, 13, 9010]
    assert (
        dropped_ids["suffix_dedup"],
        dropped_ids["decontamination"],
        dropped_ids["bpe"],
    ) == ([], [16], [])


def test_empty_input_returns_no_rows(spark, empty_corpus):
    assert collect_tuples(corpus_pipeline.run(spark, empty_corpus)) == []


def test_resume_skips_completed_stages_unless_input_changed(
    spark, tmp_path, monkeypatch
):
    calls = []
    faults = [F.raise_error("stopped").cast("string")]

    def uppercase_text(spark, docs_df, data_dir):
        calls.append("shout")
        return docs_df.withColumn("text", F.upper("text"))

    def reverse_text(spark, docs_df, data_dir):
        calls.append("mirror")
        return docs_df.withColumn("text", faults.pop() if faults else F.reverse("text"))

    def resume_pipeline():
        return collect_tuples(
            corpus_pipeline.resume(spark, str(tmp_path), str(tmp_path / "work")), "text"
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("shout", uppercase_text), ("mirror", reverse_text)]
    )
    write_corpus(tmp_path, [(1, "ab")])
    with pytest.raises(Exception, match="stopped"):
        resume_pipeline()
    assert resume_pipeline() == resume_pipeline() == [("BA",)] and calls == [
        "shout",
        "mirror",
        "mirror",
    ]
    write_corpus(tmp_path, [(1, "abc")])
    assert resume_pipeline() == [("CBA",)]
