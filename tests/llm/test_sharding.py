import zlib
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from acrewatch.llm import reports
from acrewatch.llm.sharding import assign_shards
from tests.llm.corpus import (
    diff_rows,
    make_documents_df,
    generate_text,
    read_rows,
    collect_tuples,
)


def assert_contiguous_slots(assignments):
    counts = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]


def test_shards_contain_all_documents_with_near_optimal_boundaries(spark, corpus):
    actual = sorted(
        collect_tuples(reports.shard_index(spark, corpus)), key=lambda row: row[4:6]
    )
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in read_rows(corpus)]
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts
    ]
    assert not diff_rows([(*row[:4], row[6]) for row in actual], expected)
    assert_contiguous_slots([row[4:6] for row in actual])

    offsets = list(accumulate((row[1] for row in actual), initial=0))
    target_size = offsets[-1] / 40
    for shard in range(1, 41):
        deviation = abs(
            sum(row[1] for row in actual if row[4] < shard) - shard * target_size
        )
        assert (
            deviation
            <= max(
                0.002 * target_size,
                min(abs(offset - shard * target_size) for offset in offsets),
            )
            + 1e-6
        )


def test_balances_shards_despite_duplicate_texts_and_rows(spark):
    rows = [
        (doc_id, generate_text(doc_id if doc_id % 2 else 0, 20))
        for doc_id in range(2000)
    ] + [(None, "again" * 20)] * 1000
    sizes = (
        assign_shards(make_documents_df(spark, rows), 12)
        .groupBy("shard")
        .agg(F.sum("size"))
    )
    sizes = [size for _, size in collect_tuples(sizes)]
    assert sizes == pytest.approx([sum(sizes) / 12] * 12, rel=0.006)


def test_multipart_shards_preserve_key_order_with_one_shuffle(spark):
    docs_df = spark.range(2000).select(
        F.pow("id", 5).cast("long").alias("doc_id"), F.lit("four").alias("text")
    )
    sharded_df = assign_shards(
        docs_df, 4, F.col("doc_id"), tolerance=0, part_bytes=2500
    )
    expected = [divmod(i, 500) for i in range(2000)]
    assert [
        row[1:] for row in sorted(collect_tuples(sharded_df, "doc_id", "shard", "slot"))
    ] == expected
    assert (
        sharded_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )


def test_handles_fewer_rows_than_shards_and_empty_input(spark, empty_corpus):
    sharded_df = assign_shards(make_documents_df(spark, [(None, None)] * 2), 5)
    assert collect_tuples(sharded_df, "size", "slot", "part") == [(16, 0, "mine")] * 2
    same_key_df = assign_shards(
        make_documents_df(spark, [(None, None)] * 2), 5, F.col("doc_id")
    )
    assert sorted(collect_tuples(same_key_df, "size", "slot", "part")) == [
        (16, 0, "mine"),
        (16, 1, "mine"),
    ]
    assert collect_tuples(reports.shard_index(spark, empty_corpus)) == []
