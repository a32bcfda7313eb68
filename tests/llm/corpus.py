"""Small test corpora. All texts here and in the tests are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "north": "ka ko ku sk rk ja vi hy".split(),
    "south": "la lo me na ri ão ció sa".split(),
    "east": "да ни мо ры ше чу во ль".split(),
}

# Output and intermediate column names that could collide with a caller's columns.
CONFLICTING_COLUMNS = (
    "ids n_tokens decoded start size shard slot part key row node rank piece data spans n_words n_bytes matches "
    "kept score host held_out training label lang_pred licences category _result0 _key0 _found0 _measures0 _words0"
).split()


def generate_text(seed: object, num_words: int, language: str = "north") -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


# Valid (doc_id, text) rows that exercise edge cases.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r "),
    (9004, "x"),
    (9005, "12 345 ... !?"),
    (
        9006,
        "ÉCOLE école İstanbul ǅ 中文字符 🙂🙂 a\x00b no break em \x1c\x85 it's <|endoftext|>",
    ),
    (9007, generate_text("long", 30_000)),
    (9008, "a" * 20_000),
    (9009, "ab " * 3000),
    (9010, generate_text("twice", 70)),
    (9010, generate_text("twice", 70)),
    (9011, generate_text("one id", 60)),
    (9011, generate_text("two texts", 60)),
    (None, generate_text("no id", 60)),
    (None, None),
    (-(2**63), generate_text("lowest", 55)),
    (2**63 - 2, generate_text("highest", 55)),
]


def extract_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def to_arrow_table(rows: Sequence[tuple], id_column: str = "doc_id") -> pa.Table:
    """Build an Arrow table from (id, text) tuples with optional language and source fields."""
    fields = [
        (id_column, pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
    return pa.Table.from_pylist(
        [dict(zip(dict(fields), row)) for row in rows], pa.schema(fields)
    )


def make_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns whose names collide with those the operators use."""
    return (
        spark.createDataFrame(to_arrow_table(rows))
        .repartition(3)
        .withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})
    )


def write_corpus(
    data_dir: Path, rows: Sequence[tuple], benchmark: Sequence[tuple] = ()
) -> str:
    table = to_arrow_table(rows)
    lengths = pa.array(
        [None if row[1] is None else len(row[1]) for row in rows], pa.int64()
    )
    pq.write_table(
        table.append_column("n_chars", lengths), data_dir / "documents.parquet"
    )
    pq.write_table(
        to_arrow_table(benchmark, "item_id").select([0, 1]),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str = "documents") -> list[tuple]:
    return [
        tuple(row.values())[:4]
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in (df.select(*columns) if columns else df).toArrow().to_pylist()
    ]


def diff_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> list[tuple]:
    """Compare rows as multisets and return the extra and missing ones."""
    actual, expected = Counter(actual), Counter(expected)
    return [("extra", row) for row in actual - expected] + [
        ("missing", row) for row in expected - actual
    ]
