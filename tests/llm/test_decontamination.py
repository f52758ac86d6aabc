"""Test benchmark leak detection against a brute-force reference. All items are synthetic."""

import random
from fractions import Fraction

import pyarrow as pa
import pytest

from orderloom.llm import decontamination
from orderloom.llm.decontamination import find_leaks, remove_leaks
from orderloom.operators import joins
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_chinese_text,
    generate_text,
    create_df_with_conflicts,
    shingles,
    words,
)

ITEM_SCHEMA = {"item_id": pa.int64(), "text": pa.string()}


def expected_contamination(rows, items, threshold=0.8, width=5):
    shingled_items = [(item_id, shingles(text, width)) for item_id, text in items]
    return sorted(
        (doc_id, item_id, len(doc_shingles & item_shingles) / len(item_shingles))
        for doc_id, doc_shingles in (
            (doc_id, shingles(text, width)) for doc_id, text in rows
        )
        for item_id, item_shingles in shingled_items
        if len(doc_shingles & item_shingles) / len(item_shingles) >= threshold
    )


@pytest.mark.parametrize(
    "threshold, width, broadcast_bytes", [(0.8, 5, 2**20), (0.35, 3, 0)]
)
def test_finds_full_and_partial_leaks_across_document_sizes(
    spark, spread, monkeypatch, threshold, width, broadcast_bytes
):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(0)
    items = [
        (n, generate_text(n, size))
        for n, size in enumerate([9, 14, 14, 24, 40, 59, 130, 400])
    ]
    rows = list(enumerate(EDGE_CASE_TEXTS, -20))
    for doc_id in range(240):
        item_words = rng.choice(items)[1].split()
        prefix = item_words[: max(1, round(len(item_words) * rng.uniform(0.3, 1.2)))]
        padding = 40_000 if doc_id == 0 else rng.choice([0, 3, 50, 600])
        rows.append(
            (
                doc_id,
                f"{generate_text(1000 + doc_id, padding)}\n{', '.join(prefix).upper()}!",
            )
        )
    expected = expected_contamination(rows, items, threshold, width)
    docs = documents(spark, rows + rows[-30:])
    benchmark = create_df_with_conflicts(spark, ITEM_SCHEMA, items + items[:3])
    leaks = find_leaks(docs, benchmark, width=width, threshold=threshold)
    assert sorted(leaks.collect()) == expected and 50 < len(expected) < 230


def test_shared_instruction_causes_no_false_positives_or_negatives(spark, spread):
    instruction = generate_text(1, 30)
    passage = generate_text(2, 100)
    prompts = [
        (n, f"{instruction} {generate_text(100 + n, 8 + n % 20)}") for n in range(60)
    ]
    index, _ = decontamination._build_item_index(
        create_df_with_conflicts(spark, ITEM_SCHEMA, prompts), 5, Fraction(4, 5)
    )
    probes = [value for row in index.collect() for value in row.signature]
    assert max(map(probes.count, probes)) <= decontamination.MAX_DISTINCTIVE_FREQUENCY

    items = prompts + [
        (100 + n, f"{passage} {generate_text(200 + n, 18 + n)}") for n in range(12)
    ]
    rows = [(n, f"{generate_text(300 + n, 40)} {instruction}") for n in range(20)]
    rows += [
        (50, passage),
        *((100 + n, text[: -3 * n - 1]) for n, (_, text) in enumerate(prompts)),
    ]
    leaks = find_leaks(
        documents(spark, rows), create_df_with_conflicts(spark, ITEM_SCHEMA, items)
    ).collect()
    assert sorted(leaks) == expected_contamination(rows, items)
    assert {item_id for doc_id, item_id, _ in leaks if doc_id <= 50} == set(
        range(100, 107)
    )


def test_handles_entire_benchmark_in_one_document_and_duplicate_items(spark):
    items = [(n, generate_text(min(n, 1000), 20)) for n in range(1500)]
    rows = [
        (1, "\n".join(text for _, text in items)),
        (2, generate_text(1000, 90)),
        (2, generate_text(7, 17)),
    ]
    leaks = find_leaks(
        documents(spark, rows), create_df_with_conflicts(spark, ITEM_SCHEMA, items)
    )
    assert sorted(leaks.collect()) == expected_contamination(rows, items)


def test_finds_short_and_cjk_items_in_long_documents(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", 1000)
    short_texts = ["Guernica", "Name seven", "Why so blue", "Who painted it first"]
    short_texts += ["漢字", generate_chinese_text(1, 30)]
    items = list(enumerate([*short_texts, generate_text(1, 300)]))
    rows = [
        (n, f"{generate_text(10 + n, 3000)} {text}? {generate_text(20 + n, 3000)}")
        for n, text in items
    ]
    rows += [
        (20, f"{generate_chinese_text(2, 50)}{short_texts[-1]}abc。"),
        (21, "Who painted it last? Why so"),
    ]
    leaks = find_leaks(
        documents(spark, rows), create_df_with_conflicts(spark, ITEM_SCHEMA, items)
    )
    assert sorted(leaks.collect()) == [(n, n, 1.0) for n, _ in items] + [(20, 5, 1.0)]


def test_short_items_do_not_lengthen_signatures_for_long_items(spark):
    long_items, short_items = (
        [(n, generate_text(n, size)) for n in range(20)] for size in (400, 5)
    )
    docs = documents(spark, [(1, generate_text(100, 10_000))])

    def get_signature_lengths(items) -> list[int]:
        _, partitions = decontamination._build_item_index(
            create_df_with_conflicts(spark, ITEM_SCHEMA, items), 5, Fraction(4, 5)
        )
        signatures = decontamination._document_signatures(docs, partitions)
        return [
            length
            for _, length in sorted(signatures.groupBy("partition").count().collect())
        ]

    (baseline_length,), (short_item_length, long_item_length) = get_signature_lengths(
        long_items
    ), get_signature_lengths(long_items + short_items)
    assert baseline_length == long_item_length < 1000 < short_item_length


def test_detects_leaks_in_original_text_of_trimmed_documents(spark):
    instruction = generate_text(1, 25)
    questions = [generate_text(2, 40), generate_text(3, 40), "Who painted Guernica"]
    items = create_df_with_conflicts(
        spark, ITEM_SCHEMA, [(0, f"{instruction} {question}") for question in questions]
    )
    remaining_questions = {
        1: questions[0],
        2: questions[1],
        3: questions[1],
        4: "",
        5: questions[2],
    }
    original_questions = {0: questions[2], **remaining_questions, 4: questions[0]}
    original_rows = [
        (n, f"{generate_text(10 + n, 50)} {instruction} {question}")
        for n, question in original_questions.items()
    ]
    trimmed_rows = [
        (n, f"{generate_text(10 + n, 50)} {remainder}")
        for n, remainder in remaining_questions.items()
    ]
    clean_rows = [(6, generate_text(2, 20)), (7, None)]
    docs = documents(spark, trimmed_rows + clean_rows)
    original_docs = documents(spark, original_rows + clean_rows)
    retained_rows = remove_leaks(docs, items, uncut=original_docs).collect()
    assert sorted(row.doc_id for row in retained_rows) == [4, 6, 7]


@pytest.mark.parametrize("broadcast_ids", [0, 100])
def test_searches_original_text_only_for_changed_documents(
    spark, monkeypatch, broadcast_ids
):
    original_overlaps = decontamination._overlaps
    searched_rows = []

    def spy_overlaps(texts, *args):
        searched_rows.extend(texts.select("doc_id", "text", "current").collect())
        return original_overlaps(texts, *args)

    monkeypatch.setattr(decontamination, "_overlaps", spy_overlaps)
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", broadcast_ids)
    item = generate_text(1, 20)
    unchanged_rows = [(1, "as it was"), (2, None), (3, "one of two"), (None, item)]
    trimmed_rows = [(3, "the other"), (4, "")]
    original_rows = [(3, "the other one"), (4, item)]
    docs = documents(spark, unchanged_rows + trimmed_rows)
    original_docs = documents(
        spark, [*unchanged_rows, *original_rows, (0, item), (None, "no id")]
    )
    retained_rows = remove_leaks(
        docs,
        create_df_with_conflicts(spark, ITEM_SCHEMA, [(1, item)]),
        uncut=original_docs,
    ).collect()
    assert sorted((row.doc_id for row in retained_rows), key=str) == [1, 2, 3, 3, None]
    assert sorted(row[:2] for row in searched_rows if not row.current) == original_rows


def test_handles_threshold_boundary_short_items_and_edge_case_rows(spark):
    item_words = words(1, 14)
    items = [
        (1, " ".join(item_words)),
        (None, "Two words"),
        (3, None),
        (4, ""),
        (5, "?!"),
    ]
    retained_rows = [
        (1, " ".join(item_words[:11])),
        (2, "two more words"),
        (3, ""),
        (4, None),
        (5, "?!"),
    ]
    retained_rows += [(None, " ".join(item_words))]
    contaminated_rows = [
        (8, " ".join(item_words[:12])),
        (9, "two, words"),
        (10, "two words and more"),
    ]
    docs = documents(spark, retained_rows + contaminated_rows)
    cleaned = remove_leaks(docs, create_df_with_conflicts(spark, ITEM_SCHEMA, items))
    assert cleaned.columns == docs.columns and set(cleaned.collect()) == set(
        docs.collect()[:6]
    )


@pytest.mark.parametrize("docs, items", [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_empty_corpus_or_benchmark_has_no_leaks(spark, docs, items):
    assert (
        find_leaks(
            documents(spark, docs), create_df_with_conflicts(spark, ITEM_SCHEMA, items)
        ).collect()
        == []
    )
