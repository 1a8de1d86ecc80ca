"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages
except the last return documents and preserve every input column.

Texts are never truncated, and null text is treated as empty. The near-deduplication stage collapses
duplicate rows to one row and documents without words to one row, breaking ties by the smaller id.
Documents with a null id are processed like any other. Empty input tables produce an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from traywise.llm.decontamination import drop_contaminated
from traywise.llm.line_dedup import remove_repeated_lines
from traywise.llm.near_dedup import drop_near_duplicates
from traywise.llm.queries import (
    TOXICITY_THRESHOLD,
    packing_manifest,
    read_table,
    training_labels,
)
from traywise.llm.scratch import ScratchDirectory
from traywise.llm.toxicity import drop_toxic, fit_toxicity

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out toxic documents using a model trained on the labelled documents in ``sf_dir``.

    If there are no labels to train on, all documents are kept.
    """
    model = fit_toxicity(
        read_table(spark, sf_dir, "documents"), training_labels(spark, sf_dir)
    )
    return drop_toxic(docs, model, TOXICITY_THRESHOLD) if len(model.terms) else docs


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines and drop documents whose lines were all removed."""
    deduped_df = remove_repeated_lines(
        docs.select("doc_id", "text", struct("*").alias("given"))
    )
    updated_row = col("given").withField("text", col("text"))
    if "n_chars" in docs.columns:
        new_length = when(col("n_removed") > 0, length("text"))
        updated_row = updated_row.withField(
            "n_chars", new_length.otherwise(col("given.n_chars"))
        )
    filtered_df = deduped_df.filter("n_removed = 0 OR n_removed < n_lines")
    return filtered_df.select(updated_row.alias("row")).select("row.*")


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packed_into_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a training sequence."""
    return packing_manifest(docs)


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_repeated_lines),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark_leaks),
    ("packing", packed_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    with ScratchDirectory(spark, "corpus-pipeline") as scratch:
        docs, previous_df = read_table(spark, sf_dir, "documents"), None
        for _, stage in STAGES:
            docs = previous_df = scratch.write(
                stage(spark, docs, sf_dir), replacing=previous_df
            )
        return scratch.keep(docs)
