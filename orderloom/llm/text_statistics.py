"""Document-level text quality statistics that need no language-specific word lists."""

import string
from collections import Counter

import numpy as np
import pyarrow as pa

from orderloom.llm.buffers import (
    GOLDEN_GAMMA,
    flatten_bytes,
    hash_slices,
    mix64,
    group_indices,
    run_starts,
    iter_text_slices,
)
from orderloom.llm.words import split_words

# ASCII character classes. Any ASCII character not listed is a control character.
CHARACTER_CLASSES = {
    "lower_case": string.ascii_lowercase,
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "blanks": string.whitespace,
    "full_stops": ".",
    "pauses": ",;:",
    "exclamations": "!?",
    "quotes_and_brackets": "\"'()[]",
    "symbols": "#$%&*+-/<=>@\\^_`{|}~",
}
CHARACTER_CLASS_NAMES = [*CHARACTER_CLASSES, "controls", "beyond_ascii"]
SENTENCE_ENDS = list(b".!?\"'")
BULLETS = list(b"-*#>")
SHORT_WORD_BYTES = 3
LONG_WORD_BYTES = 20
SHORT_LINE_BYTES = 30
PHRASE_WORDS = (2, 3, 5)

# Each statistic is a (numerator, denominator) pair of counts. A None denominator means a raw count.
STATISTICS = [
    ("bytes", None),
    ("words", None),
    ("lines", None),
    ("word_bytes", "words"),
    ("words", "lines"),
    ("words", "full_stops"),
    *(
        (count, "bytes")
        for count in (*CHARACTER_CLASS_NAMES, "stutters", "repeated_line_bytes")
    ),
    *(
        (count, "words")
        for count in ("short_words", "long_words", "top_word", "word_surprise")
    ),
    *((f"repeated_{n}_words", "words") for n in (1, *PHRASE_WORDS)),
    *(
        (count, "lines")
        for count in ("short_lines", "ended_lines", "bullets", "repeated_lines")
    ),
]

_BYTE_TO_CLASS = np.repeat(
    [
        CHARACTER_CLASS_NAMES.index("controls"),
        CHARACTER_CLASS_NAMES.index("beyond_ascii"),
    ],
    128,
)
for _kind, _members in enumerate(CHARACTER_CLASSES.values()):
    _BYTE_TO_CLASS[list(_members.encode())] = _kind


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of STATISTICS per text. Null and empty texts get all zeros."""
    size = len(texts)
    counts = Counter()
    words = []
    lines = []
    for text_slice in iter_text_slices(texts):
        data, bounds = flatten_bytes(text_slice)
        counts.update(_byte_counts(data, bounds))
        slice_words = split_words(text_slice)
        hashes = hash_slices(slice_words.data, slice_words.starts, slice_words.lengths)
        words.append((group_indices(slice_words.per_text), hashes, slice_words.lengths))
        lines.append(_extract_lines(data, bounds))
    counts.update(_word_counts(size, *map(np.concatenate, zip(*words))))
    counts.update(_line_counts(size, *map(np.concatenate, zip(*lines))))
    columns = [
        counts[numerator] / np.maximum(counts[denominator], 1)
        for numerator, denominator in STATISTICS
    ]
    return np.column_stack(columns).astype(np.float32)


def _byte_counts(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    sizes = np.diff(bounds)
    text_indices = group_indices(sizes)
    bins = text_indices * len(CHARACTER_CLASS_NAMES) + _BYTE_TO_CLASS[data]
    class_counts = np.bincount(
        bins, minlength=len(sizes) * len(CHARACTER_CLASS_NAMES)
    ).reshape(-1, len(CHARACTER_CLASS_NAMES))
    is_triple_repeat = (
        (data[2:] == data[1:-1])
        & (data[2:] == data[:-2])
        & (text_indices[2:] == text_indices[:-2])
    )
    repeat_counts = np.bincount(
        text_indices[2:][is_triple_repeat], minlength=len(sizes)
    )
    return {
        "bytes": sizes,
        "stutters": repeat_counts,
        **dict(zip(CHARACTER_CLASS_NAMES, class_counts.T)),
    }


def _extract_lines(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the text index, hash, length, first byte and last byte of each non-empty line."""
    in_line = (data != ord("\n")) & (data != ord("\r"))
    continues_line = np.zeros(len(data) + 1, bool)
    continues_line[1:-1] = in_line[1:] & in_line[:-1]
    continues_line[bounds] = False
    starts, last_positions = (
        np.flatnonzero(in_line & ~mask)
        for mask in (continues_line[:-1], continues_line[1:])
    )
    text_indices = np.searchsorted(bounds, starts, side="right") - 1
    lengths = last_positions + 1 - starts
    return (
        text_indices,
        hash_slices(data, starts, lengths),
        lengths,
        data[starts],
        data[last_positions],
    )


def _word_counts(
    size: int, text_indices: np.ndarray, hashes: np.ndarray, lengths: np.ndarray
) -> dict[str, np.ndarray]:
    words_per_text = np.bincount(text_indices, minlength=size)
    term_text_indices, term_freqs = _count_hashes(size, text_indices, hashes)
    max_word_freq = np.zeros(size, np.int64)
    np.maximum.at(max_word_freq, term_text_indices, term_freqs)
    counts = {
        "words": words_per_text,
        "word_bytes": np.bincount(text_indices, lengths, size),
        "short_words": np.bincount(text_indices, lengths <= SHORT_WORD_BYTES, size),
        "long_words": np.bincount(text_indices, lengths >= LONG_WORD_BYTES, size),
        "top_word": max_word_freq,
        "word_surprise": np.bincount(
            term_text_indices,
            term_freqs * np.log2(words_per_text[term_text_indices] / term_freqs),
            size,
        ),
        "repeated_1_words": np.bincount(term_text_indices, term_freqs - 1, size),
    }
    ngram_hashes = hashes
    for n in range(2, max(PHRASE_WORDS) + 1):
        ngram_hashes = ngram_hashes[:-1] * GOLDEN_GAMMA + hashes[n - 1 :]
        if n in PHRASE_WORDS:
            valid_starts = np.flatnonzero(
                text_indices[: len(ngram_hashes)] == text_indices[n - 1 :]
            )
            term_text_indices, term_freqs = _count_hashes(
                size, text_indices[valid_starts], ngram_hashes[valid_starts]
            )
            counts[f"repeated_{n}_words"] = np.bincount(
                term_text_indices, term_freqs - 1, size
            )
    return counts


def _line_counts(size: int, *lines: np.ndarray) -> dict[str, np.ndarray]:
    text_indices, hashes, lengths, first_bytes, last_bytes = lines
    order = np.lexsort((hashes, text_indices))
    is_duplicate = np.ones(len(order), bool)
    is_duplicate[order[run_starts(text_indices[order], hashes[order])]] = False
    weights = {
        "lines": None,
        "short_lines": lengths <= SHORT_LINE_BYTES,
        "ended_lines": np.isin(last_bytes, SENTENCE_ENDS),
        "bullets": np.isin(first_bytes, BULLETS),
        "repeated_lines": is_duplicate,
        "repeated_line_bytes": is_duplicate * lengths,
    }
    return {
        name: np.bincount(text_indices, weight, size)
        for name, weight in weights.items()
    }


def _count_hashes(
    size: int, text_indices: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count of each distinct (text, hash) pair."""
    text_bits = size.bit_length()
    keys = np.sort(
        text_indices.astype(np.uint64) << 64 - text_bits | mix64(hashes) >> text_bits
    )
    group_starts = run_starts(keys)
    return (keys[group_starts] >> 64 - text_bits).astype(np.int64), np.diff(
        group_starts, append=len(keys)
    )
