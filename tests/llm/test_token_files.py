import io
import zlib
from collections import Counter
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from acrewatch.llm import reports, stream_vbyte
from acrewatch.llm.chunk_tokenizer import ChunkTokenizer
from acrewatch.llm.token_files import read_frames, read_token_files, write_token_files
from tests.llm.corpus import (
    diff_rows,
    make_documents_df,
    generate_text,
    read_rows,
    collect_tuples,
)


@cache
def tokenizers_for(name: str) -> tuple[Tokenizer, ChunkTokenizer]:
    reference_tokenizer = Tokenizer.from_file(reports.resolve_tokenizer_path(name))
    reference_tokenizer.encode_special_tokens = True
    return reference_tokenizer, ChunkTokenizer(
        reports.resolve_tokenizer_path(name), memory_bytes=2000
    )


def reference_token_ids(
    text: str | None, name: str = reports.TOKENIZER_FILE
) -> list[int]:
    return tokenizers_for(name)[0].encode(text or "", add_special_tokens=False).ids


def test_token_files_contain_all_documents_in_id_order(spark, corpus):
    actual = sorted(
        collect_tuples(reports.token_file_index(spark, corpus)), key=lambda row: row[1]
    )
    tokenized = [
        (doc_id, np.array([*reference_token_ids(text), 0], "<u4"))
        for doc_id, text, *_ in read_rows(corpus)
    ]
    expected = [(doc_id, len(ids), zlib.crc32(ids)) for doc_id, ids in tokenized]
    assert not diff_rows([(row[0], *row[2:]) for row in actual], expected)
    assert [row[1] for row in actual] == list(
        accumulate((row[2] for row in actual[:-1]), initial=0)
    )
    assert [row[0] for row in actual] == sorted(
        row[0] for row in actual if row[0] is not None
    ) + [None, None]


def test_ranks_tokens_by_frequency_and_reads_only_intact_files_in_manifest(
    spark, tmp_path
):
    rows = [(doc_id, generate_text(doc_id, 40)) for doc_id in range(60)]
    output_dir = tmp_path / "data set"
    tokenizer_path = reports.resolve_tokenizer_path(reports.TOKENIZER_FILE)
    manifest = write_token_files(
        make_documents_df(spark, rows),
        tokenizer_path,
        str(output_dir),
        50256,
        frame_bytes=600,
    ).collect()
    counts = Counter(
        token for _, text in rows for token in [*reference_token_ids(text), 50256]
    )
    ranking = sorted(collect_tuples(spark.read.parquet(f"{output_dir}/ranking")))
    assert [row[1:] for row in ranking] == sorted(
        counts.items(), key=lambda item: (-item[1], item[0])
    )
    assert sum(file.n_bytes for file in manifest) < 1.7 * counts.total()
    assert len(manifest) > 1 and sorted(
        manifest, key=lambda file: file.start
    ) == sorted(manifest)

    # Simulate executor loss by leaving a partially written file that is not in the manifest.
    content = (output_dir / manifest[0].file).read_bytes()
    (output_dir / "tokens" / "lost.svb").write_bytes(content[:50])
    actual = sorted(
        collect_tuples(read_token_files(spark, str(output_dir)), "doc_id", "ids")
    )
    assert [np.frombuffer(ids, "<u4").tolist() for _, ids in actual] == [
        [*reference_token_ids(t), 50256] for _, t in rows
    ]
    with pytest.raises(ValueError, match="damaged"):
        list(read_frames(io.BytesIO(content[:-1]), np.arange(len(counts))))
    with pytest.raises(ValueError, match="not empty"):
        write_token_files(
            make_documents_df(spark, rows), tokenizer_path, str(output_dir)
        )


def test_empty_input_returns_no_rows(spark, empty_corpus):
    assert collect_tuples(reports.token_file_index(spark, empty_corpus)) == []


def test_stream_vbyte_matches_published_layout():
    control, data = stream_vbyte.encode(np.array([1, 0x0302, 0x060504, 0x0A090807, 11]))
    assert (control.tolist(), data.tolist()) == ([0b11100100, 0], list(range(1, 12)))


@given(st.lists(st.integers(0, 2**32 - 1)))
def test_stream_vbyte_round_trips_uint32_values(values):
    assert (
        stream_vbyte.decode(
            *stream_vbyte.encode(np.array(values, "<u4")), len(values)
        ).tolist()
        == values
    )


@pytest.mark.parametrize("name", [reports.TOKENIZER_FILE, "word_bpe_49k.json"])
@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.none() | st.text("as't1  \n\n\r.,é中  　\x1c\x7f\x85", max_size=30),
        min_size=1,
    )
)
def test_cached_chunk_tokenization_matches_full_text_tokenization(name, texts):
    actual = tokenizers_for(name)[1].encode(pa.array(texts, pa.string()))
    assert [ids.tolist() for ids in actual] == [
        reference_token_ids(text, name) for text in texts
    ]
