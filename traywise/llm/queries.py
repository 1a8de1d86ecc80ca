"""Queries that run the operators on the full tables of a data directory with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    size,
    transform,
    trim,
)

from traywise.llm.chat import (
    format_conversation_trees,
    extract_masked_text,
    parse_turns,
)
from traywise.llm.decontamination import find_contamination
from traywise.llm.documents import null_to_empty
from traywise.llm.line_dedup import remove_repeated_lines
from traywise.llm.near_dedup import near_duplicate_classes
from traywise.llm.neighbours import nearest_neighbours
from traywise.llm.packing import pack
from traywise.llm.pii import IDENTIFIER_PATTERNS, sanitise
from traywise.llm.quality import fit_quality, score_quality
from traywise.llm.reply_trees import turns_to_linear_trees
from traywise.llm.substring_dedup import remove_repeated_passages
from traywise.llm.tokenizing import tokenize_into_pieces
from traywise.llm.toxicity import fit_toxicity, score_toxicity
from traywise.llm.training import is_held_out

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3

NUM_NEIGHBOURS = 20
QUERY_ID_STRIDE = 20

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SEQUENCE_LENGTH = 4096


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels, excluding the 20% holdout set."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out(col("doc_id")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, training_labels(spark, data_dir))
    return _format_predictions(
        score_toxicity(docs, model), "toxicity", TOXICITY_THRESHOLD
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being of good quality."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality(docs, training_labels(spark, data_dir))
    return _format_predictions(score_quality(docs, model), "quality", QUALITY_THRESHOLD)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with near-duplicates of earlier lines removed."""
    deduplicated = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "n_lines", "n_removed", "text")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's word counts and a hash of the remaining text."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    normalised_text = trim(
        regexp_replace(null_to_empty("text"), r"\s{2,}|[\t-\r]", " ")
    )
    kept_text = col("kept")
    num_spaces = octet_length(kept_text) - octet_length(replace(kept_text, lit(" ")))
    return deduplicated.withColumn("kept", normalised_text).select(
        "doc_id",
        (col("n_removed") + num_spaces + (kept_text != "").cast("int")).alias(
            "n_words"
        ),
        "n_removed",
        sha2(kept_text, 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster."""
    clusters = near_duplicate_classes(read_table(spark, data_dir, "documents"))
    return clusters.select("doc_id", "class_id", "class_size", "is_representative")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated with benchmark items and list the matching item ids."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    contamination = find_contamination(docs, benchmark)
    return contamination.select("doc_id", "contaminated", "item_ids", "similarity")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts, spans as ``kind:start:end``, and redacted text."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return sanitise(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_PATTERNS
        ),
        sha2(format_spans(filter_spans(*IDENTIFIER_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
        "text",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest neighbours of each vector whose id is a multiple of :data:`QUERY_ID_STRIDE`."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % QUERY_ID_STRIDE == 0)
    return nearest_neighbours(queries, vectors, NUM_NEIGHBOURS)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format each conversation, parse it back, and return counts and hashes of the parsed content."""
    chats = format_conversation_trees(turns_to_linear_trees(turns)).select(
        "conv_id",
        parse_turns(col("formatted")).alias("turns"),
        extract_masked_text(col("formatted"), col("loss_mask")).alias("masked"),
        length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    return chats.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("masked").cast("long").alias("loss_chars"),
        sha2("masked", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset of every document piece."""
    return packing_manifest(read_table(spark, data_dir, "documents"))


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack the documents, replacing each piece's token ids with a CRC32 checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_LENGTH, END_OF_DOCUMENT_ID
    )
    return pack(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def _format_predictions(
    scored: DataFrame, score_col: str, threshold: float
) -> DataFrame:
    return scored.select(
        "doc_id",
        is_held_out(col("doc_id")).alias("held_out"),
        col(score_col).alias("score"),
        (col(score_col) >= threshold).cast("int").alias("predicted"),
    )
