"""Tests for suffix arrays and substring deduplication against brute-force references."""

import os
import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.anchors import anchor_bytes, split_into_segments
from orderloom.llm.substring_dedup import deduplicate_substrings, remove_repeated_text
from orderloom.llm.suffix_array import permuted_common_prefixes, suffix_array
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text

SMALL_ALPHABET_BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"ab", b"\xff"]), max_size=200
).map(b"".join)


def brute_force_dedup(rows, window=100):
    """Return each text's size in bytes, removed spans and retained bytes, keyed by document ID."""
    seen_windows, results = set(), {}
    for doc_id, text in sorted(set(rows)):
        content = (text or "").encode()
        removal_mask = bytearray(len(content))
        for start in range(len(content) - window + 1):
            if content[start : start + window] in seen_windows:
                removal_mask[start : start + window] = b"\1" * window
            seen_windows.add(content[start : start + window])
        runs = groupby(range(len(content)), removal_mask.__getitem__)
        runs = [list(run) for is_removed, run in runs if is_removed]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )
        results[doc_id] = (
            len(content),
            [(run[0], run[-1] + 1) for run in runs],
            retained_bytes,
        )
    return results


def assert_dedup_matches_brute_force(spark, rows, window=100, **dedup_options):
    expected = brute_force_dedup(rows, window)
    actual = deduplicate_substrings(
        documents(spark, rows), window, **dedup_options
    ).collect()
    assert sorted(row.doc_id for row in actual) == sorted(doc_id for doc_id, _ in rows)
    for doc_id, *result in actual:
        assert tuple(result) == expected[doc_id], doc_id


@settings(deadline=None)
@given(SMALL_ALPHABET_BYTES | st.binary(max_size=200))
def test_suffix_and_lcp_arrays_match_brute_force(content):
    data = np.frombuffer(content, np.uint8)
    suffix_starts = suffix_array(data)
    suffixes = [content[start:] for start in suffix_starts]
    assert suffixes == sorted(content[start:] for start in range(len(content)))
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert (
        permuted_common_prefixes(data, suffix_starts)[suffix_starts].tolist()
        == expected_lcp
    )


@settings(deadline=None)
@given(SMALL_ALPHABET_BYTES, st.integers(1, 40))
def test_each_window_is_in_one_segment_and_duplicates_share_an_anchor(content, window):
    content = content + b"x" * window + content
    data = np.frombuffer(content, np.uint8)
    offsets = np.array([0, len(content)])
    anchor_by_window, window_starts = {}, []
    for _, segment_start, segment_end, anchor in zip(
        *split_into_segments(data, offsets, window, anchor_bytes(window))
    ):
        for start in range(segment_start, segment_end - window + 1):
            assert (
                anchor_by_window.setdefault(content[start : start + window], anchor)
                == anchor
            )
            window_starts.append(start)
    assert window_starts == list(range(len(content) - window + 1))


@pytest.mark.parametrize("crowd", [1024, 3])
def test_dedup_handles_duplicates_shared_passages_runs_and_edge_cases(
    spark, spread, crowd
):
    rng = random.Random(0)
    passage = generate_text(1, 60)
    boilerplate = "=" * 5 + generate_text(2, 9)
    window_text = "".join(rng.choices("abcdefgh", k=100))
    texts = (
        [generate_text(3, 200)] * 20
        + EDGE_CASE_TEXTS
        + ["x" * 5000, "x" * 100, "abc" * 700, "y" * 101]
    )
    texts += [
        f"<{window_text}>",
        f"[{window_text}]",
        f"({window_text[:99]})",
        window_text[:50],
        window_text[50:],
    ]
    texts += [
        f"{generate_text(n, n)} {passage[n:]} {generate_text(n + 99, 7)} {passage[:150]}"
        for n in range(25)
    ]
    texts += [
        f"{generate_text(200 + n, 30)} {boilerplate} {generate_text(n % 7, 30)}"
        for n in range(40)
    ]
    rng.shuffle(texts)
    rows = [(i * 10**15 - 2**62, text) for i, text in enumerate(texts)]
    assert_dedup_matches_brute_force(spark, rows[::-1] + rows[:10], crowd=crowd)


def test_dedup_across_chunks_of_long_text(spark):
    long_text = generate_text(4, 80_000)
    assert_dedup_matches_brute_force(
        spark,
        [
            (2, long_text + long_text[200_000:280_000]),
            (1, long_text[225_000:245_000:1]),
        ],
    )


def test_dedup_with_short_window(spark):
    assert_dedup_matches_brute_force(
        spark, [(n, generate_text(n, 40)) for n in range(20)], window=12, crowd=8
    )


def test_remove_repeated_text_preserves_columns_and_utf8_boundaries(spark):
    shared_text = generate_text(5, 30)
    # é and è start with the same byte, and é and ĩ end with the same byte.
    rows = [
        (1, f"é{shared_text}é"),
        (2, f"aĩ{shared_text}èb"),
        (2, "other"),
        (3, None),
        (None, shared_text),
    ]
    docs_df = documents(spark, rows)
    cleaned_df = remove_repeated_text(docs_df)
    assert cleaned_df.dtypes == docs_df.dtypes
    assert {(row.doc_id, row.text, row.spans) for row in cleaned_df.collect()} == {
        (doc_id, text, "spans") for doc_id, text in [rows[0], (2, "ab"), *rows[2:]]
    }


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_substrings(documents(spark, [])).collect() == []
