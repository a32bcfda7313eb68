"""Reports that run each corpus operator on the full ``documents`` table in an input directory.

Each report has one row per document. Large outputs are reported as digests so that runs can be compared.
Tokenizer files are loaded from ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewatch.llm import bpe
from acrewatch.llm.decontamination import mark_contamination
from acrewatch.llm.frames import text_or_empty
from acrewatch.llm.language_id import identify_languages, train_languages
from acrewatch.llm.language_model import score_documents
from acrewatch.llm.licences import scan_licences
from acrewatch.llm.near_duplicates import near_duplicate_groups
from acrewatch.llm.prefix_bpe import Encoder
from acrewatch.llm.quality import evaluate_documents
from acrewatch.llm.repeated_passages import mark_repeated_passages
from acrewatch.llm.sharding import assign_shards, write_shards
from acrewatch.llm.token_files import read_token_files, write_token_files
from acrewatch.sources.inputs import read_table
from acrewatch.sources.workspace import new_folder

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    base_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not base_dir:
        raise ValueError(
            f"Name the folder that holds {name}, as an argument or in TOKENIZER_DIR"
        )
    return os.path.join(base_dir, name)


def _in_fold(n_folds: int, fold: int) -> Column:
    """Return whether a document is in ``fold``, based on the CRC32 of its ID. Null IDs belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def bpe_round_trip(
    spark: SparkSession, input_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each text with the multilingual vocabulary, returning token counts and both digests."""
    encoder = Encoder.from_rank_file(resolve_tokenizer_path(RANK_FILE, tokenizer_dir))
    decoded = bpe.encode_and_decode(read_table(spark, input_dir, "documents"), encoder)
    digests = F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return decoded.select("doc_id", "n_tokens", *digests)


def token_file_index(
    spark: SparkSession,
    input_dir: str,
    *,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, and read back each document's offset, token count and checksum."""
    target_dir = out_dir or new_folder(spark, "tokens")
    write_token_files(
        read_table(spark, input_dir, "documents"),
        resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir),
        target_dir,
    )
    return read_token_files(spark, target_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicate_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's near-duplicate group, using five-word shingles and a similarity threshold of 0.75."""
    return near_duplicate_groups(read_table(spark, input_dir, "documents")).drop("key")


def repeated_passage_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how many bytes and spans are removed from each document by deduplicating 100-byte substrings."""
    marked = mark_repeated_passages(read_table(spark, input_dir, "documents"))
    summary_cols = F.size("spans").cast("long").alias("n_spans"), F.sha2(
        "kept_bytes", 256
    ).alias("kept_sha256")
    return marked.select("doc_id", "n_bytes", "n_removed", *summary_cols)


def contamination_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's overlap with the ``benchmark`` table, the matched items and the longest match."""
    marked = mark_contamination(
        read_table(spark, input_dir, "documents"),
        read_table(spark, input_dir, "benchmark"),
    )
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        F.coalesce(F.array_max("matches.n_words"), F.lit(0)).alias("longest_match"),
    )


def quality_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's quality metrics and whether it is kept, using ``source`` as the host."""
    return evaluate_documents(
        read_table(spark, input_dir, "documents"), F.col("source")
    )


def licence_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's declared licences, their most restrictive category and the supporting evidence."""
    return scan_licences(read_table(spark, input_dir, "documents")).select(
        "doc_id",
        F.array_join("licences", ",").alias("licences"),
        "category",
        F.array_join("evidence.identifier", ",").alias("sentences"),
        "n_unknown",
    )


def shard_index(
    spark: SparkSession, input_dir: str, *, out_dir: str | None = None, shards: int = 40
) -> DataFrame:
    """Write the corpus as shards balanced by byte size, and read back each document's shard, slot and checksum.

    ``law`` is the balancing criterion. ``grown_shard`` is null because changing the shard count moves all boundaries.
    """
    sharded = assign_shards(read_table(spark, input_dir, "documents"), shards)
    return write_shards(sharded, out_dir or new_folder(spark, "shards")).select(
        "doc_id",
        "size",
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def language_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's predicted language. A third of the documents are held out of training."""
    docs = read_table(spark, input_dir, "documents").withColumn(
        "held_out", _in_fold(3, 1)
    )
    prototypes = train_languages(docs.where(~F.col("held_out")))
    return identify_languages(docs, prototypes).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def language_model_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document with a language model trained on the corpus. A tenth are held out of training."""
    scores = score_documents(
        read_table(spark, input_dir, "documents"), ~_in_fold(10, 0)
    )
    perplexity = F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity")
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        perplexity,
    )
