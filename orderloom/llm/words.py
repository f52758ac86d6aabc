"""Tokenize text into lowercase words: runs of letters, digits and combining marks."""

import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderloom.llm.buffers import flatten_bytes, concat_ranges

# Almost all assigned code points from this plane onward are ideographs.
FIRST_IDEOGRAPHIC_PLANE = 0x20000

# Inclusive code point ranges of scripts written without spaces between words.
UNSPACED_BLOCKS = {
    "Thai and Lao": (0x0E00, 0x0EFF),
    "Myanmar": (0x1000, 0x109F),
    "Khmer": (0x1780, 0x17FF),
    "Ideographic marks and kana": (0x3000, 0x30FF),
    "Han": (0x3400, 0x9FFF),
    "Han, for compatibility": (0xF900, 0xFAFF),
    "Half-width katakana": (0xFF66, 0xFF9F),
    "Han, extended": (FIRST_IDEOGRAPHIC_PLANE, 0x3FFFF),
}
_UNSPACED_BOUNDARIES = np.ravel(
    [(first, last + 1) for first, last in UNSPACED_BLOCKS.values()]
)


class WordSpans(NamedTuple):
    """Word spans for a batch of texts, as byte offsets into one lowercase UTF-8 buffer."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @property
    def per_text(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(np.searchsorted(self.starts, self.text_bounds))


def split_words(texts: pa.Array, *, split_unspaced: bool = False) -> WordSpans:
    """Tokenize a batch of texts into words. Lowercasing preserves the character count.

    With `split_unspaced`, each character in UNSPACED_BLOCKS is treated as a separate word.
    """
    data, bounds = flatten_bytes(pc.utf8_lower(texts))
    is_word_byte = (data - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
    lead_offsets, widths, code_points = _decode_multibyte_chars(data)
    is_separator = ~_build_word_char_mask().take(code_points, mode="clip")
    is_word_byte[concat_ranges(lead_offsets[is_separator], widths[is_separator])] = (
        False
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[bounds] = False
    if split_unspaced:
        is_unspaced = (
            np.searchsorted(_UNSPACED_BOUNDARIES, code_points, side="right") % 2 == 1
        )
        continues_word[lead_offsets[is_unspaced]] = continues_word[
            (lead_offsets + widths)[is_unspaced]
        ] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    return WordSpans(
        data,
        bounds,
        starts,
        np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts,
    )


def _decode_multibyte_chars(
    data: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the lead byte offset, byte width and code point of each non-ASCII character."""
    lead_offsets = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
    code_points = data[lead_offsets] & (0x7F >> widths)
    for byte_idx in (1, 2, 3):
        continuation_bits = data.take(lead_offsets + byte_idx, mode="clip") & 0x3F
        code_points = np.where(
            byte_idx < widths, code_points << 6 | continuation_bits, code_points
        )
    return lead_offsets, widths, code_points


@cache
def _build_word_char_mask() -> np.ndarray:
    code_points = range(FIRST_IDEOGRAPHIC_PLANE + 1)
    return np.array(
        [
            unicodedata.category(chr(code_point))[0] in "LMN"
            for code_point in code_points
        ]
    )
