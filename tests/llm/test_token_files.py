"""Tests for the word-by-word encoder, Elias-Fano encoding and token file round trips."""

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import tokenizer
from orderloom.llm.elias_fano import EliasFano
from orderloom.llm.queries import stored_tokens
from orderloom.llm.token_files import TokenFile, read_token_files, write_token_files
from orderloom.llm.tokenizer import DEFAULT_VOCABULARY, Encoder
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text

EDGE_CASE_FRAGMENTS = [
    *" \n\r\t\x1c\x85\xa0 　'.,-1aZé×߿漢🙂́",
    "  ",
    "\n\n",
    "'s",
    "'re",
    "the",
    "ll",
]
TEXTS = (
    st.none()
    | st.text()
    | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join)
)


@pytest.fixture(scope="module", params=[DEFAULT_VOCABULARY, "word_bpe_49k.json"])
def encoder(request, vocabularies):
    return Encoder((vocabularies / request.param).read_text())


def assert_matches_reference_tokenizer(encoder, texts):
    tokens, offsets = encoder.encode(pa.array(texts, pa.string()))
    reference_tokenizer = encoder.tokenizer
    expected = [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(tokens, offsets[1:-1])
    ] == expected


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_word_splitting_preserves_token_ids(encoder, texts):
    assert_matches_reference_tokenizer(encoder, texts)


def test_encoder_handles_added_tokens_and_full_cache(encoder, monkeypatch):
    monkeypatch.setattr(tokenizer, "MEMO_BYTES", 2000)
    for texts in [
        ["a <|endoftext|> b", "c"],
        *([generate_text(seed, 200)] for seed in range(5)),
    ]:
        assert_matches_reference_tokenizer(encoder, texts)


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9), min_size=1).map(sorted))
def test_elias_fano_round_trip(values):
    encoded = EliasFano.from_bytes(
        EliasFano.encode(np.array(values, np.uint64)).to_bytes()
    )
    assert encoded.values(0, len(values)).tolist() == list(encoded) == values


def test_elias_fano_supports_random_access_in_near_optimal_space():
    values = np.cumsum(np.random.default_rng(0).geometric(1 / 1000, 50_000))
    encoded = EliasFano.encode(values)
    for start, stop in [
        (0, 1),
        (255, 257),
        (256, 512),
        (31_000, 49_999),
        (49_999, 50_000),
    ]:
        assert (encoded.values(start, stop) == values[start:stop]).all()
    assert 8 * len(encoded.to_bytes()) / len(values) < math.log2(1000) + 2.2
    with pytest.raises(ValueError):
        EliasFano.encode(values[::-1])


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_token_files_round_trip_in_document_order(
    spark, spread, tmp_path, ids_of, end_id
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, n) for n in range(300)),
        generate_text(0, 60_000),
    ]
    rows = [(n * 7919 % 1009 - 500, text) for n, text in enumerate(texts)]
    rows += [
        (-(2**63), "first"),
        (2**63 - 1, "last"),
        (600, "b"),
        (600, "a"),
        (600, "a"),
    ]
    output_dir = str(tmp_path / "tokens")
    write_token_files(
        documents(spark, [*rows, (None, "no id")]), output_dir, end_id=end_id
    )

    expected, offset = [], 0
    for doc_id, text in sorted(rows):
        token_ids = np.array([*ids_of(text), end_id], "<u4")
        expected.append((doc_id, offset, len(token_ids), token_ids.tobytes()))
        offset += len(token_ids)
    assert sorted(read_token_files(spark, output_dir).collect()) == expected
    assert (
        sorted(read_token_files(spark, output_dir, doc_id=600).collect())
        == expected[-4:-1]
    )
    assert read_token_files(spark, output_dir, doc_id=599).collect() == []


def test_files_roll_over_and_truncated_file_is_rejected(spark, tmp_path, ids_of):
    text = "ten tokens " * 1000
    output_dir = tmp_path / "tokens"
    docs_df = spark.range(900).selectExpr("0 AS doc_id", f"'{text}' AS text")
    write_token_files(docs_df, str(output_dir), end_id=2, file_tokens=1)
    offsets = [
        row.start
        for row in read_token_files(spark, str(output_dir)).select("start").collect()
    ]
    assert sorted(offsets) == [i * (len(ids_of(text)) + 1) for i in range(900)]
    first_file, *other_files = output_dir.glob("*.tokens")
    assert len(other_files) >= 2
    with pytest.raises(ValueError, match="not a complete"):
        TokenFile(pa.BufferReader(first_file.read_bytes()[:-1]))


def test_empty_input_returns_no_rows(spark):
    assert stored_tokens(spark, {"documents": documents(spark, [])}).collect() == []
