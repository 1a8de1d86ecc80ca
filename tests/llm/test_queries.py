"""End-to-end tests for the LLM queries and the corpus pipeline."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpus import (
    make_documents_df,
    replace_words,
    make_edge_case_rows,
    generate_text,
    count_result_rows,
)
from traywise.llm import queries
from traywise.llm.statements import DEDUPLICATED_PASSAGES


def write_tables(data_dir, **tables):
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_deduplicated_passages_match_reference_sql(spark, small_tables):
    expected = run_sql(DEDUPLICATED_PASSAGES, small_tables)
    assert_same_rows(queries.deduplicated_passages(spark, small_tables), expected)


@pytest.mark.parametrize(
    "query, label, positive_from",
    [(queries.toxicity_scores, "toxic", 0.5), (queries.quality_scores, "quality", 0.3)],
)
def test_classifiers_are_accurate_on_held_out_labels(
    spark, tables, query, label, positive_from
):
    scores_pdf = query(spark, tables).toPandas()
    assert list(scores_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores_pdf.doc_id
    ]
    assert (scores_pdf.predicted == (scores_pdf.score >= positive_from)).all()
    training_pdf = queries.training_labels(spark, tables).toPandas()
    assert not scores_pdf.merge(training_pdf).held_out.any()
    held_out_pdf = scores_pdf.query("held_out").merge(
        pd.read_parquet(f"{tables}/labels.parquet")
    )
    assert (held_out_pdf.predicted == held_out_pdf[label]).mean() > 0.95


def test_embedding_neighbours_recall_on_sample_data(spark, tables):
    vectors_pdf = pd.read_parquet(f"{tables}/embeddings.parquet").sort_values("vec_id")
    matrix = np.stack(vectors_pdf.embedding).astype(float)
    exact_scores = pd.DataFrame(
        matrix @ matrix.T, vectors_pdf.vec_id, vectors_pdf.vec_id
    )
    neighbours_by_query = (
        queries.embedding_neighbours(spark, tables)
        .toPandas()
        .groupby("query_id")
        .vec_id
    )
    assert neighbours_by_query.size().to_dict() == {
        vec_id: 20 for vec_id in vectors_pdf.vec_id if vec_id % 20 == 0
    }
    recalls = [
        ids.isin(exact_scores[qid].drop(qid).nlargest(20).index).mean()
        for qid, ids in neighbours_by_query
    ]
    assert np.mean(recalls) >= 0.9


def test_personal_data_spans_are_counted_and_hashed(spark, tmp_path):
    # The email address and numbers are synthetic.
    texts = ["😀 a@b.example +378282246310005, 999.1.1.1", None]
    data_dir = write_tables(tmp_path, documents={"doc_id": [1, 2], "text": texts})
    spans = "email:2:13,phone:14:30,card:15:30"
    assert sorted(queries.personal_data(spark, data_dir).drop("text").collect()) == [
        (1, 1, 0, 1, 1, hashlib.sha256(spans.encode()).hexdigest(), spans),
        (2, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]


def test_each_stage_drops_expected_documents(spark, tmp_path):
    # The toxic text and benchmark item are synthetic.
    labelled_rows = [
        (n, f"{generate_text(20, n)} {'nincompoop' * (n % 4 == 0)}")
        for n in range(100, 200)
    ]
    benchmark_text = generate_text(30, 1)
    original_text = generate_text(200, 2)
    near_duplicate_text = replace_words(original_text, 100).replace(" x100 ", " x100\n")
    rows = [
        (1, f"{generate_text(40, 3)} Nincompoop!"),
        (2, original_text),
        (3, original_text),
        (4, near_duplicate_text),
        (5, f"{generate_text(40, 4)} {benchmark_text}"),
        (6, f"{replace_words(original_text, 7)}\n{generate_text(10, 5)}"),
        *labelled_rows,
        *make_edge_case_rows(),
    ]
    make_documents_df(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    ).write.parquet(str(tmp_path / "documents.parquet"))
    labels = {
        "doc_id": [n for n, _ in labelled_rows],
        "toxic": [int(n % 4 == 0) for n, _ in labelled_rows],
    }
    data_dir = write_tables(
        tmp_path, labels=labels, benchmark={"item_id": [0], "text": [benchmark_text]}
    )

    docs_df, dropped_ids = queries.read_table(spark, data_dir, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, data_dir).write.parquet(str(tmp_path / name))
        input_df, docs_df = docs_df, spark.read.parquet(str(tmp_path / name))
        assert docs_df.dtypes == input_df.dtypes
        dropped_ids[name] = sorted(
            n
            for (n,) in count_result_rows(input_df, "doc_id")
            - count_result_rows(docs_df, "doc_id")
        )
    assert dropped_ids == {
        "toxicity": [1, *range(100, 200, 4)],
        "line_dedup": [3],
        "near_dedup": [4, 9002, 9003, 9004],
        "decontamination": [5],
    }
    expected_row = (generate_text(10, 5), len(generate_text(10, 5)))
    assert count_result_rows(docs_df.where("doc_id = 6"), "text", "n_chars") == Counter(
        [expected_row]
    )
    packed_rows = corpus_pipeline.run(spark, data_dir).select("doc_id").collect()
    assert Counter(map(tuple, packed_rows)) == count_result_rows(docs_df, "doc_id")


def test_pipeline_handles_empty_tables(spark, tmp_path):
    ids = pa.array([], pa.int64())
    texts = pa.array([], pa.string())
    data_dir = write_tables(
        tmp_path,
        documents={"doc_id": ids, "text": texts},
        labels={"doc_id": ids, "toxic": ids},
        benchmark={"item_id": ids, "text": texts},
    )
    assert corpus_pipeline.run(spark, data_dir).collect() == []
