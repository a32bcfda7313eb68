import itertools
import random
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from acrewatch.llm import bpe, reports
from acrewatch.llm.arrays import RaggedArray
from acrewatch.llm.prefix_bpe import SPLIT_PATTERN, EditableText, Encoder, PrefixTable
from tests.llm.corpus import (
    diff_rows,
    make_documents_df,
    generate_text,
    read_rows,
    collect_tuples,
)

TEXTS = st.text("ab e'st1 \n\t.,é中🙂 \x1c\x85", max_size=40)


@cache
def public_encoder() -> Encoder:
    return Encoder.from_rank_file(reports.resolve_tokenizer_path(reports.RANK_FILE))


@cache
def library(encoder: Encoder):
    ranks = {token: rank for rank, token in enumerate(encoder.vocabulary.to_pylist())}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_round_trip_report_matches_tiktoken_ids_and_original_bytes(spark, corpus):
    expected = []
    for doc_id, text, *_ in read_rows(corpus):
        ids = np.array(library(public_encoder())(text or ""), "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(ids).hexdigest(),
                sha256((text or "").encode()).hexdigest(),
            )
        )
    assert not diff_rows(
        collect_tuples(reports.bpe_round_trip(spark, corpus)), expected
    )


def test_overwrites_output_columns_and_preserves_other_columns(spark, empty_corpus):
    encoded = bpe.encode(make_documents_df(spark, [(1, "Hello")]), public_encoder())
    assert collect_tuples(
        bpe.decode(encoded, public_encoder()), "n_tokens", "decoded", "_result0"
    ) == [(1, b"Hello", "mine")]
    assert collect_tuples(reports.bpe_round_trip(spark, empty_corpus)) == []


@settings(deadline=None, max_examples=60)
@given(st.lists(TEXTS, min_size=1, max_size=8))
def test_encode_matches_tiktoken_on_arbitrary_text(texts):
    encoder = public_encoder()
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == list(
        map(library(encoder), texts)
    )


@pytest.mark.parametrize("seed", range(5))
def test_encode_handles_shuffled_ranks_and_unreachable_tokens(seed):
    rng = random.Random(seed)
    multibyte_tokens = [
        bytes(letters)
        for size in range(2, 6)
        for letters in itertools.product(b"ab", repeat=size)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(multibyte_tokens, 30)
    encoder = Encoder({token: rank for rank, token in enumerate(tokens)})
    texts = [
        "".join(rng.choices("ab", k=rng.choice([3, 5, 9, 30, 300]))) for _ in range(200)
    ]
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == list(
        map(library(encoder), texts)
    )


def test_prefix_table_encodes_prefixes_and_recomputes_edits_locally():
    encode = library(public_encoder())
    text = generate_text(1, 1000).replace(" ", "")
    table = PrefixTable(public_encoder(), text[:2000].encode())
    table.append(text[2000:].encode())
    assert all(
        table.ids(length) == encode(text[:length]) for length in range(0, len(text), 97)
    )
    assert table.replace(100, 110, b"edited") < 200
    assert table.ids() == encode(text[:100] + "edited" + text[110:])


@settings(deadline=None, max_examples=60)
@given(
    TEXTS, st.lists(st.tuples(st.integers(0, 50), st.integers(0, 5), TEXTS), max_size=4)
)
def test_incremental_edits_match_full_reencoding(initial_text, edits):
    editable = EditableText(public_encoder(), initial_text)
    for offset, num_removed, inserted in edits:
        editable.replace(offset, offset + num_removed, inserted[:5])
        editable.append(inserted[5:])
        assert editable.ids() == library(public_encoder())(editable.text)


def test_rejects_unknown_ids_and_incomplete_vocabularies():
    with pytest.raises(IndexError):
        public_encoder().decode(RaggedArray(np.array([10**6], "<u4"), np.array([0, 1])))
    with pytest.raises(ValueError, match="256 bytes"):
        Encoder({b"a": 0})
