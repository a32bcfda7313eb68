"""Clean and tokenise raw documents: ``python corpus_pipeline.py --input FOLDER --output FOLDER``.

Each stage reads the full output of the previous stage and is materialized as Parquet before the next begins.
All but the last preserve their input columns. Every stage accepts null and empty texts, null and
duplicate ids and an empty table; see its operator for how these are handled.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatch.llm import bpe
from acrewatch.llm.decontamination import remove_contaminated
from acrewatch.llm.frames import stored, text_or_empty
from acrewatch.llm.language_id import filter_known_languages, train_languages
from acrewatch.llm.near_duplicates import remove_near_duplicates
from acrewatch.llm.prefix_bpe import Encoder
from acrewatch.llm.repeated_passages import remove_repeated_passages
from acrewatch.llm.reports import RANK_FILE, resolve_tokenizer_path
from acrewatch.session import build_session
from acrewatch.sources.inputs import read_table
from acrewatch.sources.workspace import SharedPath, run_folder, scratch_folder


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents, and drop texts with no letters or no known language."""
    return filter_known_languages(docs, train_languages(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return remove_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages, drop documents left empty, and recompute ``n_chars`` if present."""
    deduplicated = remove_repeated_passages(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text overlaps the input directory's ``benchmark`` table."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``ids``, ``n_tokens`` and a ``round_trip`` flag that is true if the ids decode to the original text."""
    encoder = Encoder.from_rank_file(resolve_tokenizer_path(RANK_FILE))
    decoded = bpe.encode_and_decode(docs, encoder)
    return decoded.withColumn(
        "round_trip", F.col("decoded") == text_or_empty().cast("binary")
    ).drop("decoded")


STAGES = [
    ("language_id", keep_languages),
    ("near_dedup", drop_near_duplicates),
    ("suffix_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the last stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    with scratch_folder(spark) as scratch_dir:
        for stage_number, (_, stage) in enumerate(STAGES, start=1):
            docs = stored(
                stage(spark, docs, sf_dir),
                scratch_dir if stage_number < len(STAGES) else None,
            )
    return docs


def resume(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage under ``work_dir`` and reuse stages that are already complete.

    Checkpoints are keyed by a fingerprint of the input files, so changed input reruns every stage. Each stage
    attempt has its own directory and is reused only if complete. Nothing in ``work_dir`` is deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    fingerprint = _input_fingerprint(spark, sf_dir)
    for name, stage in STAGES:
        stage_dir = f"{work_dir}/{fingerprint}/{name}"
        attempt_dirs = (
            f"{stage_dir}/{attempt}"
            for attempt in sorted(SharedPath(spark, stage_dir).children())
        )
        completed_dir = next(
            (
                path
                for path in attempt_dirs
                if SharedPath(spark, f"{path}/_SUCCESS").exists()
            ),
            None,
        )
        docs = (
            spark.read.parquet(completed_dir)
            if completed_dir
            else stored(stage(spark, docs, sf_dir), stage_dir)
        )
    return docs


def _input_fingerprint(spark: SparkSession, sf_dir: str) -> str:
    """Hash the vocabulary path and the path, size and modification time of every input file that has rows."""
    metadata_columns = [
        f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
    ]
    documents, benchmark = (
        read_table(spark, sf_dir, name).select(*metadata_columns)
        for name in ("documents", "benchmark")
    )
    files = documents.union(benchmark).distinct()
    return files.agg(
        F.hex(
            F.xxhash64(
                F.bit_xor(F.xxhash64("*")), F.lit(resolve_tokenizer_path(RANK_FILE))
            )
        )
    ).first()[0]


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and encode it as token ids."
    )
    parser.add_argument(
        "--input",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the encoded documents"
    )
    parser.add_argument(
        "--work",
        help="folder that keeps finished stages, so that a stopped run can go on",
    )
    args, spark = parser.parse_args(), build_session()
    with run_folder(spark):
        encoded = (
            resume(spark, args.input, args.work)
            if args.work
            else run(spark, args.input)
        )
        encoded.write.parquet(args.output)


if __name__ == "__main__":
    main()
