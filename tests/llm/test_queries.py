"""Tests for the corpus jobs on sample tables, against SQL, brute force and held-out labels."""

import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pytest

from orderloom.catalog import get_reference_sql
from orderloom.llm import queries
from orderloom.llm.tables import CORPUS_SCHEMAS
from tests.llm.corpora import shingles
from tests.llm.test_jaccard_join import expected_clusters
from tests.llm.test_licenses import split
from tests.llm.test_substring_dedup import brute_force_dedup
from tests.test_recovery import losing_shuffle_output


@pytest.fixture(scope="module")
def database(small):
    connection = duckdb.connect()
    for table_name in CORPUS_SCHEMAS:
        connection.sql(
            f"CREATE VIEW {table_name} AS SELECT * FROM '{small}/{table_name}.parquet'"
        )
    return connection


@pytest.fixture(scope="module")
def texts(database):
    return database.sql("SELECT doc_id, text FROM documents ORDER BY doc_id").fetchall()


@pytest.mark.parametrize(
    "job", [queries.nearest_vectors, queries.archived_pages, queries.infilled_texts]
)
def test_job_matches_reference_sql(spark, small, database, job):
    actual = job(spark, small).toArrow()
    expected = database.sql(get_reference_sql(job)).to_arrow_table()
    sort_keys = [(name, "ascending") for name in expected.column_names]
    assert actual.schema.types == expected.schema.types
    assert (
        actual.sort_by(sort_keys).to_pylist() == expected.sort_by(sort_keys).to_pylist()
    )


def test_repeated_passages_recovers_from_shuffle_output_loss(spark, small, texts):
    with losing_shuffle_output(spark, every_seconds=0.3):
        actual = queries.repeated_passages(spark, small).collect()
    assert sorted(actual) == [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (size, spans, retained_bytes) in brute_force_dedup(texts).items()
    ]


def test_stored_and_packed_token_checksums_match_reference(spark, small, texts, ids_of):
    token_ids_by_doc = {doc_id: ids_of(text) for doc_id, text in texts}

    def crc32(token_ids):
        return zlib.crc32(np.array(token_ids, "<u4").tobytes())

    total_tokens = 0
    for (doc_id, _), row in zip(
        texts, sorted(queries.stored_tokens(spark, small).collect())
    ):
        assert row == (
            doc_id,
            total_tokens,
            len(token_ids_by_doc[doc_id]) + 1,
            crc32([*token_ids_by_doc[doc_id], 2]),
        )
        total_tokens += row.n_tokens
    chunks = queries.packed_pieces(spark, small).collect()
    for chunk in chunks:
        assert chunk.ids_crc32 == crc32(
            [*token_ids_by_doc[chunk.doc_id], 0][chunk.start :][: chunk.length]
        )
    assert total_tokens == sum(
        len(token_ids) + 1 for token_ids in token_ids_by_doc.values()
    )
    assert total_tokens == sum(chunk.length for chunk in chunks)
    assert total_tokens > 0.98 * 1024 * len({chunk.sequence_id for chunk in chunks})


def test_benchmark_leaks_match_brute_force(spark, small, database, texts):
    benchmark_items = [
        (item_id, shingles(text))
        for item_id, text in database.table("benchmark").fetchall()
    ]
    assert sorted(
        row[:2] for row in queries.benchmark_leaks(spark, small).collect()
    ) == sorted(
        (doc_id, item_id)
        for doc_id, doc_shingles in ((doc_id, shingles(text)) for doc_id, text in texts)
        for item_id, item_shingles in benchmark_items
        if len(doc_shingles & item_shingles) >= 0.8 * len(item_shingles)
    )


def test_near_duplicate_clusters_match_reference(spark, small, texts):
    assert sorted(queries.near_copies(spark, small).collect()) == expected_clusters(
        dict(texts)
    )


def test_license_labels_match_phrases_in_text(spark, medium):
    license_phrases = {
        "all-rights-reserved": "all rights reserved",
        "apache": "apache license",
        "cc-by-nc": "cc by nc",
        "gpl": "general public license",
        "mit": "mit license",
    }
    actual = dict(
        queries.license_findings(spark, medium).select("doc_id", "labels").collect()
    )
    source_docs = duckdb.sql(f"SELECT doc_id, text FROM '{medium}/documents.parquet'")
    for doc_id, text in source_docs.fetchall():
        normalized = " ".join(split(text))
        assert actual[doc_id] == ",".join(
            label for label, phrase in license_phrases.items() if phrase in normalized
        )


def test_held_out_toxicity_recall_and_false_positive_rate(spark, medium):
    labels_df = spark.read.parquet(f"{medium}/labels.parquet")
    predictions_df = (
        queries.toxicity_scores(spark, medium)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(
        predictions_df.groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.88 and positive_rate_by_label[0] < 0.01


def test_held_out_quality_recall_and_false_positive_rate(spark, medium):
    labels_df = spark.read.parquet(f"{medium}/labels.parquet")
    predictions_df = (
        queries.quality_scores(spark, medium)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(
        predictions_df.groupBy("quality").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.99 and positive_rate_by_label[0] < 0.3


def test_held_out_language_accuracy(spark, small, database):
    expected_languages = dict(
        database.sql("SELECT doc_id, lang FROM documents").fetchall()
    )
    predictions = queries.document_languages(spark, small).filter("held_out").collect()
    assert (
        np.mean(
            [row.lang_pred == expected_languages[row.doc_id] for row in predictions]
        )
        > 0.98
    )


@pytest.mark.parametrize(
    "job",
    [
        queries.repeated_passages,
        queries.packed_pieces,
        queries.document_languages,
        queries.infilled_texts,
    ],
)
def test_job_tolerates_invalid_utf8(spark, job):
    # Deliberately malformed: a truncated multi-byte character and a byte never valid in UTF-8.
    invalid_text_expr = "concat('word ', id, CAST(X'E282' AS STRING), ' ', CAST(X'FF' AS STRING)) AS text"
    docs_df = spark.range(4).selectExpr(
        "id AS doc_id", invalid_text_expr, "'en' AS lang"
    )
    assert len(job(spark, {"documents": docs_df}).collect()) == 4
