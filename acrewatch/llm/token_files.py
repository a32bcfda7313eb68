"""Binary token id files, compressed by giving frequent tokens shorter codes.

Each id is replaced by its frequency rank in the corpus, and the ranks are encoded with
:mod:`~acrewatch.llm.stream_vbyte`. A dataset is a directory containing:

- ``manifest``: a Parquet table of the committed files and their offsets in the token stream.
- ``ranking``: a Parquet table of ``rank``, ``token_id`` and ``occurrences``.
- ``tokens/*.svb``: sequences of frames, with file names that sort in stream order. All numbers are
  little-endian. A frame consists of a header (``SVB1``, 64-bit counts of documents, tokens and data bytes,
  then the CRC-32 of the body), a 17-byte entry per document (id, token count, null-id flag), the
  control bytes and the data bytes.

Each task attempt writes uniquely named files, and Spark commits only successful attempts to the
manifest. A lost executor can therefore leave an orphan file behind, but cannot corrupt the dataset.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import accumulate, chain, groupby
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatch.llm import stream_vbyte
from acrewatch.llm.arrays import (
    RaggedArray,
    compress_int32,
    decompress_int32,
    lengths_to_offsets,
)
from acrewatch.llm.chunk_tokenizer import ChunkTokenizer
from acrewatch.llm.frames import (
    split_batches,
    document_key,
    map_batches,
    generate_unique_ids,
    stored,
    text_or_empty,
)
from acrewatch.session import task_count
from acrewatch.sources.inputs import small_table
from acrewatch.sources.workspace import SharedPath, scratch_folder, task_file_system

_MAGIC = b"SVB1"
_HEADER = struct.Struct("<4sQQQI")
_ENTRY = np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8"), ("no_id", "?")])
_FRAME_SCHEMA = "frame long, entries binary, ids binary, token_ids array<long>, occurrences array<long>"
_MANIFEST_SCHEMA = "file string, n_documents long, n_tokens long, n_bytes long"


class Frame(NamedTuple):
    """Consecutive documents and their token ids."""

    doc_ids: pa.Array
    ids: RaggedArray


def write_token_files(
    docs_df: DataFrame,
    tokenizer_path: str,
    output_dir: str,
    eos_token_id: int = 0,
    frame_bytes: int = 4 << 20,
) -> DataFrame:
    """Tokenise each full text, append ``eos_token_id``, and write the tokens in ascending ``doc_id`` order.

    Returns the manifest. ``output_dir`` must be new or empty, and accessible to ``pyarrow.fs`` on the executors.
    A null or empty text produces only the EOS token. Null ids sort last, ties are broken by text hash,
    and duplicate rows are preserved. Other columns are ignored; empty input produces no token files.
    Each frame holds about ``frame_bytes`` of text, or a single larger document.
    """
    spark = docs_df.sparkSession
    output_path = SharedPath(spark, output_dir)
    if output_path.children():
        raise ValueError(f"The folder {output_dir} is not empty")
    with scratch_folder(spark) as scratch_dir:
        frames_df = stored(
            _tokenise_frames(docs_df, tokenizer_path, eos_token_id, frame_bytes),
            scratch_dir,
        )
        ids_by_rank = _write_ranking(frames_df, output_dir)
        SharedPath(spark, f"{output_dir}/tokens").make_folder()
        # Safe to collect: one row per file, so roughly one per task.
        files = sorted(
            stored(
                _write_frames(frames_df, ids_by_rank, output_path.uri()), scratch_dir
            ).collect()
        )
    offsets = accumulate((file.n_tokens for file in files), initial=0)
    rows = [file.asDict() | {"start": offset} for file, offset in zip(files, offsets)]
    small_table(spark, rows, f"{_MANIFEST_SCHEMA}, start long").coalesce(
        1
    ).write.parquet(f"{output_dir}/manifest")
    return spark.read.parquet(f"{output_dir}/manifest")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (token offset), ``n_tokens`` and packed 32-bit ``ids``."""
    ranking = spark.read.parquet(f"{input_dir}/ranking").toArrow().sort_by("rank")
    ids_by_rank = ranking["token_id"].to_numpy().astype("<u4")
    root_uri = SharedPath(spark, input_dir).uri()

    def read_partition(batches):
        fs, path = task_file_system(root_uri)
        for row in (row for batch in batches for row in batch.to_pylist()):
            offset = row["start"]
            with fs.open_input_stream(f"{path}/{row['file']}") as stream:
                for doc_ids, ids in read_frames(stream, ids_by_rank):
                    yield doc_ids, offset + ids.starts, ids.lengths, ids.to_binary()
                    offset += len(ids.values)
            if offset != row["start"] + row["n_tokens"]:
                raise ValueError(f"The token file {row['file']} is incomplete")

    manifest_df = spark.read.parquet(f"{input_dir}/manifest").repartition(
        task_count(spark)
    )
    return map_batches(
        manifest_df,
        read_partition,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def read_frames(stream: BinaryIO, ids_by_rank: np.ndarray) -> Iterator[Frame]:
    """Decode the frames of one token file. No Spark session is required, so a training loop can call this."""
    while header := stream.read(_HEADER.size):
        if len(header) < _HEADER.size or not header.startswith(_MAGIC):
            raise ValueError(
                "A token file is damaged: no frame begins where one should"
            )
        _, n_documents, n_tokens, data_size, checksum = _HEADER.unpack(header)
        section_ends = list(
            accumulate(
                [
                    n_documents * _ENTRY.itemsize,
                    stream_vbyte.control_size(n_tokens),
                    data_size,
                ]
            )
        )
        body = stream.read(section_ends[-1])
        if zlib.crc32(body) != checksum:
            raise ValueError("A token file is damaged: a frame fails its checksum")
        entries, control, data = np.split(
            np.frombuffer(body, np.uint8), section_ends[:-1]
        )
        entries = entries.view(_ENTRY)
        ids = ids_by_rank.take(stream_vbyte.decode(control, data, n_tokens))
        doc_ids = pa.array(entries["doc_id"].copy(), mask=entries["no_id"].copy())
        yield Frame(doc_ids, RaggedArray(ids, lengths_to_offsets(entries["n_tokens"])))


def _serialize_frame(entries: np.ndarray, ranks: np.ndarray) -> bytes:
    control, data = stream_vbyte.encode(ranks)
    body = b"".join([entries.tobytes(), control, data])
    return (
        _HEADER.pack(_MAGIC, len(entries), len(ranks), len(data), zlib.crc32(body))
        + body
    )


def _tokenise_frames(
    df: DataFrame, tokenizer_path: str, eos_token_id: int, frame_bytes: int
) -> DataFrame:
    """Tokenise into one row per frame, numbered in document order, with compressed token ids and their counts."""
    spark = df.sparkSession
    tokenizer = spark.sparkContext.broadcast(ChunkTokenizer(tokenizer_path))

    def tokenise_partition(batches):
        # Disable tokenizer parallelism by default, since each task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for frame_id, batch in zip(
            generate_unique_ids(), split_batches(batches, "text", frame_bytes)
        ):
            ids = tokenizer.value.encode(batch["text"]).terminated()
            ids.values[ids.offsets[1:] - 1] = eos_token_id
            entries = np.rec.fromarrays(
                [batch["doc_id"].fill_null(0), ids.lengths, batch["doc_id"].is_null()],
                _ENTRY,
            )
            counts = np.bincount(ids.values)
            row = (
                frame_id,
                entries.tobytes(),
                compress_int32(ids.values),
                np.flatnonzero(counts),
                counts[counts > 0],
            )
            yield [[value] for value in row]

    keyed_df = df.select(
        F.col("doc_id").cast("long"),
        text_or_empty().alias("text"),
        document_key().alias("key"),
    )
    # Break ties by source partition id so that range partitioning can split duplicate rows.
    keyed_df = keyed_df.withColumn("origin", F.spark_partition_id())
    sort_cols = ("key.rank", "key.text_hash", "origin")
    sorted_df = keyed_df.repartitionByRange(
        task_count(spark), *sort_cols
    ).sortWithinPartitions(*sort_cols)
    return map_batches(
        sorted_df.select("doc_id", "text"), tokenise_partition, _FRAME_SCHEMA
    )


def _write_ranking(frames_df: DataFrame, output_dir: str) -> np.ndarray:
    """Write and return token ids ranked by descending count, then ascending id. Collects one row per distinct id."""
    counts_df = frames_df.select(
        F.inline(F.arrays_zip("token_ids", "occurrences"))
    ).toDF("token_id", "occurrences")
    totals = (
        counts_df.groupBy("token_id")
        .agg(F.sum("occurrences").alias("occurrences"))
        .toArrow()
    )
    ranking = totals.sort_by([("occurrences", "descending"), ("token_id", "ascending")])
    ranking = ranking.add_column(0, "rank", pa.array(range(len(ranking)), pa.int64()))
    frames_df.sparkSession.createDataFrame(ranking).coalesce(1).write.parquet(
        f"{output_dir}/ranking"
    )
    return ranking["token_id"].to_numpy()


def _write_frames(
    frames_df: DataFrame, ids_by_rank: np.ndarray, root_uri: str
) -> DataFrame:
    """Write one file per run of consecutive frames in a partition, and return a manifest row for each."""
    ranks_by_id = np.zeros(ids_by_rank.max(initial=0) + 1, "<u4")
    ranks_by_id[ids_by_rank] = np.arange(len(ids_by_rank))

    def write_partition(batches):
        fs, path = task_file_system(root_uri)
        indexed_rows = enumerate(row for batch in batches for row in batch.to_pylist())
        for _, run in groupby(
            indexed_rows, lambda indexed_row: indexed_row[1]["frame"] - indexed_row[0]
        ):
            run_rows = (row for _, row in run)
            first_row = next(run_rows)
            file_name = f"tokens/{first_row['frame']:016x}-{uuid.uuid4().hex}.svb"
            totals = np.zeros((3, 1), np.int64)
            with fs.open_output_stream(f"{path}/{file_name}") as stream:
                for row in chain([first_row], run_rows):
                    entries = np.frombuffer(row["entries"], _ENTRY)
                    ranks = ranks_by_id.take(
                        decompress_int32(row["ids"], entries["n_tokens"].sum())
                    )
                    totals[:, 0] += (
                        len(entries),
                        len(ranks),
                        stream.write(_serialize_frame(entries, ranks)),
                    )
            yield [file_name], *totals

    return map_batches(
        frames_df.select("frame", "entries", "ids"), write_partition, _MANIFEST_SCHEMA
    )
