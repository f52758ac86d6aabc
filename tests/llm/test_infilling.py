"""Test fill-in-the-middle against a regex reference and the learned index against exact offsets."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from orderloom.llm.infilling import (
    InfillingConfig,
    Sentinels,
    fill_in_middle,
    restore_text,
)
from orderloom.llm.rank_index import RankIndex
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text

PATTERNS = {
    "word": r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+",
    "line": r"[^\n]+\n?|\n",
    "character": r"(?s).",
}


def expected_infill(doc_id: int, text: str | None, rule: InfillingConfig) -> tuple:
    text = text or ""
    units = re.findall(PATTERNS[rule.unit], text)
    digest = sha256(f"{rule.seed}:{doc_id}".encode()).hexdigest()
    *split_hashes, sample_hash, form_hash = (
        int(digest[i : i + 8], 16) for i in range(0, 32, 8)
    )
    if (
        not text
        or any(sentinel in text for sentinel in rule.sentinels)
        or sample_hash % 100 >= rule.percent
    ):
        return doc_id, len(units), "plain", None, None, text
    start, end = sorted(split_hash % (len(units) + 1) for split_hash in split_hashes)
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    parts = dict(zip("psm", map(str.__add__, rule.sentinels, (prefix, suffix, middle))))
    form = "spm" if form_hash % 100 < rule.suffix_first_percent else "psm"
    return (
        doc_id,
        len(units),
        form,
        len(prefix),
        len(middle),
        "".join(map(parts.get, form)),
    )


@given(
    st.lists(st.integers(0, 9) | st.integers(0, 10**9), max_size=60),
    st.integers(0, 127),
)
def test_rank_index_prediction_error_is_bounded_and_select_is_exact(gaps, max_error):
    offsets = np.cumsum(gaps, dtype=np.int64)
    ranks = np.arange(len(gaps))
    index = RankIndex.fit(offsets, max_error)
    assert np.abs(index.predict(ranks) - offsets).max(initial=0) <= max_error
    assert index.select(ranks).tolist() == offsets.tolist()


def test_rank_index_is_compact_for_word_offsets():
    offsets = np.cumsum(np.random.default_rng(0).integers(2, 12, 200_000))
    index = RankIndex.fit(offsets)
    assert (index.select(np.arange(len(offsets))) == offsets).all()
    assert 10 < len(index.firsts) < 200
    assert sum(array.nbytes for array in index) < offsets.nbytes / 7


@pytest.mark.parametrize(
    "rule",
    [
        *(InfillingConfig(unit=unit) for unit in PATTERNS),
        InfillingConfig(7, 100, 50, Sentinels("[pre.]", "[suf*]", "[mid|]")),
    ],
)
def test_output_matches_reference_and_round_trips(spark, rule):
    rng = random.Random(0)
    fragments = [*" \t\n\x0b\x0c\r\x08\x0e\x1f\xa0 a漢🙂é<>", "<S", "M>", "[pre"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(600)]
    texts += EDGE_CASE_TEXTS * 6 + ["a <M> b", "<P>", "x [mid|] y"] * 4
    texts += [generate_text(1, 150_000), f"{'x' * 700_000} y{' ' * 1000}z "] * 3
    rows = [*enumerate(texts, -40), (2**63 - 1, "a b c"), (5, "another text, same id")]
    docs = documents(spark, [*rows, *rows[:9], (None, "no id")])
    actual = fill_in_middle(docs, rule).withColumn(
        "text", restore_text("output", "form", rule)
    )
    expected = [(*expected_infill(*row, rule), row[1] or "") for row in rows + rows[:9]]
    assert sorted(map(tuple, actual.collect()), key=str) == sorted(expected, key=str)
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, ""), (2, "")]])
@pytest.mark.parametrize("unit", PATTERNS)
def test_handles_empty_input_and_null_or_empty_text(spark, rows, unit):
    actual = fill_in_middle(
        documents(spark, rows), InfillingConfig(unit=unit)
    ).collect()
    assert sorted(actual) == [
        (doc_id, 0, "plain", None, None, "") for doc_id, _ in rows
    ]


@pytest.mark.parametrize(
    "markers", [("a", "a", "b"), ("", "b", "c"), ("|p|", "|s|", "|m|")]
)
def test_rejects_ambiguous_sentinels(markers):
    with pytest.raises(ValueError, match="sentinels"):
        InfillingConfig(sentinels=Sentinels(*markers))


def test_rejects_unknown_unit():
    with pytest.raises(ValueError, match="unit"):
        InfillingConfig(unit="sentence")
