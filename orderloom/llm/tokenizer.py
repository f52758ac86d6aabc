"""Tokenize whole documents using a vocabulary file from the `tokenizers` library."""

import os
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from orderloom.llm.buffers import (
    binary_array,
    lengths_to_bounds,
    iter_chunks,
    flatten_bytes,
)
from orderloom.llm.runtime import Batches
from orderloom.sources import files

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
ENCODE_BYTES = 1 << 21

# Schema and limits of each Python worker's cache of encoded words.
CACHE_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.binary()})
MEMO_BYTES = 48 << 20
CACHE_PARTS = 256
# A space followed by visible characters. Such words keep their boundaries when concatenated.
SPACED_WORD = r"^ [!-~\x{C0}-\x{7FF}]+$"
WORD_BATCH_SIZE = 256


class EncodedBatch(NamedTuple):
    """Concatenated token ids of a batch. Document i has `tokens[bounds[i]:bounds[i + 1]]`."""

    doc_ids: np.ndarray
    tokens: np.ndarray
    bounds: np.ndarray


def broadcast_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer file's contents. Defaults to DEFAULT_VOCABULARY in $TOKENIZER_DIR."""
    path = (
        path
        or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_VOCABULARY}"
    )
    return spark.sparkContext.broadcast(files.read_text(spark, path))


def encode_documents(
    batches: Batches, vocabulary: Broadcast, end_id: int
) -> Iterator[EncodedBatch]:
    """Encode (doc_id, text) rows without special tokens, and append `end_id` to each document."""
    for chunk in iter_chunks(batches, "text", ENCODE_BYTES):
        tokens, bounds = encoder_for(vocabulary.value).encode(chunk["text"])
        tokens_with_eos = np.insert(tokens, bounds[1:], end_id)
        yield EncodedBatch(
            chunk["doc_id"].to_numpy(), tokens_with_eos, bounds + np.arange(len(bounds))
        )
        # Arrow's memory pool would otherwise retain unused memory for the lifetime of the worker.
        pa.default_memory_pool().release_unused()


class Encoder:
    """Tokenizer wrapper that produces the same ids as the library, but caches them per word.

    A byte-level tokenizer never merges across word boundaries, so texts can be split there. With
    any other tokenizer, or text containing an added token, texts are passed to the library unsplit.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        self._added = [token.content.encode() for token in added_tokens]
        self._token_bytes = _bytes_per_token(self.tokenizer)
        self._memo = CACHE_SCHEMA.empty_table()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's bounds within them."""
        data, bounds = flatten_bytes(texts)
        content = data.tobytes()
        if self._token_bytes is None or any(token in content for token in self._added):
            ids = [self._ask([text or ""]) for text in texts.to_pylist()]
            return np.concatenate(ids), lengths_to_bounds(
                [len(text_tokens) for text_tokens in ids]
            )
        word_bounds = _word_ends(data, bounds)
        words = binary_array(data, word_bounds).view(pa.string()).dictionary_encode()
        packed_ids, packed_bounds = flatten_bytes(
            self._recall(words.dictionary).take(words.indices)
        )
        return (
            packed_ids.view(np.uint32),
            packed_bounds[np.searchsorted(word_bounds, bounds)] // 4,
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the packed token ids of distinct words, encoding and caching any misses.

        A full cache evicts its newer half, since the older half holds the common words.
        """
        if self._memo.nbytes > MEMO_BYTES:
            self._memo = self._memo[: len(self._memo) // 2]
        cache_hits = self._memo.filter(pc.is_in(self._memo["word"], words))
        new_entries = self._learn(
            words.filter(pc.invert(pc.is_in(words, cache_hits["word"])))
        )
        self._memo = pa.concat_tables([self._memo, new_entries])
        if self._memo["word"].num_chunks > CACHE_PARTS:
            self._memo = self._memo.combine_chunks()
        entries = pa.concat_tables([cache_hits, new_entries])
        return entries["ids"].combine_chunks().take(pc.index_in(words, entries["word"]))

    def _learn(self, words: pa.Array) -> pa.Table:
        """Encode uncached words. Those matching SPACED_WORD are concatenated first, for speed."""
        is_spaced = pc.match_substring_regex(words, SPACED_WORD)
        spaced_words = words.filter(is_spaced)
        other_words = words.filter(pc.invert(is_spaced))
        ids = [
            self._ask(["".join(batch)])
            for batch in batched(np.asarray(spaced_words), WORD_BATCH_SIZE)
        ]
        ids += [
            self._ask(batch)
            for batch in batched(np.asarray(other_words), WORD_BATCH_SIZE)
        ]
        words = pa.concat_arrays([spaced_words, other_words])
        ids = np.concatenate([self._ask([""]), *ids])
        bounds = np.searchsorted(
            lengths_to_bounds(self._token_bytes[ids]), flatten_bytes(words)[1]
        )
        return pa.table([words, binary_array(ids, 4 * bounds)], schema=CACHE_SCHEMA)

    def _ask(self, parts: Sequence[str]) -> np.ndarray:
        options = {"is_pretokenized": True, "add_special_tokens": False}
        return np.array(
            self.tokenizer.encode_batch_fast([parts], **options)[0].ids, np.uint32
        )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the encoder for a tokenizer file's contents, cached per process."""
    return Encoder(definition)


def _bytes_per_token(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return each token's byte length by id, or None if the tokenizer is not plain byte-level BPE."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    vocabulary = tokenizer.get_vocab()
    is_plain_bpe = (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and vocabulary.keys() >= set(ByteLevel.alphabet())
    )
    if not is_plain_bpe:
        return None
    return np.bincount(list(vocabulary.values()), list(map(len, vocabulary))).astype(
        np.int64
    )


def _word_ends(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return text bounds plus offsets where the byte-level regex splits regardless of context."""
    is_alphanumeric = ((data | 0x20) - ord("a") < 26) | (data - ord("0") < 10)
    is_printable = data - ord("!") <= ord("~") - ord("!")
    # No two-byte character from U+00C0 onwards is whitespace.
    is_two_byte_lead = data - 0xC3 <= 0xDF - 0xC3
    ends_visible_char = is_printable | np.roll(is_two_byte_lead, 1)
    is_newline = data == ord("\n")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_alphanumeric[:-1] & ~is_alphanumeric[1:] & (data[1:] < 0x80)
    is_boundary[1:-1] |= ends_visible_char[:-1] & (is_newline | (data == ord(" ")))[1:]
    is_boundary[2:-1] |= (
        ends_visible_char[:-2]
        & is_newline[1:-1]
        & (is_printable | is_two_byte_lead)[2:]
    )
    is_boundary[bounds] = True
    return np.flatnonzero(is_boundary)
