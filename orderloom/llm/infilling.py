"""The fill-in-the-middle (FIM) transformation (Bavarian et al., 2022).

A text is split at two points and its middle is moved to the end, so that a left-to-right model
learns infilling. Splits fall on unit boundaries: words, lines or characters. A `RankIndex` is
fitted to all the boundaries and maps the sampled unit indices to character offsets.
"""

from dataclasses import dataclass
from functools import partial
from itertools import permutations, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.columns import ColumnOrName, all_of, to_column
from orderloom.llm.buffers import lengths_to_bounds, flatten_bytes
from orderloom.llm.documents import texts_by_id
from orderloom.llm.rank_index import RankIndex
from orderloom.llm.runtime import map_texts

PLAIN = "plain"
LAYOUTS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}
UNITS = ("word", "line", "character")
CUTS = "struct<n_units long, prefix_chars long, middle_chars long>"


class Sentinels(NamedTuple):
    """The sentinel token written before each part."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


@dataclass(frozen=True)
class InfillingConfig:
    """FIM settings: the `percent` of texts to transform, and the percent of those in SPM order.

    A 'word' `unit` includes its leading whitespace, and whitespace at the end of a text is an extra
    unit. A 'line' includes its line feed and suits source code. A 'character' is a code point and
    trains the model to complete partial words.
    """

    seed: int = 42
    percent: int = 50
    suffix_first_percent: int = 80
    sentinels: Sentinels = Sentinels()
    unit: str = "word"

    def __post_init__(self):
        if self.unit not in UNITS:
            raise ValueError(f"unit must be one of {', '.join(UNITS)}")
        if not (0 <= self.percent <= 100 and 0 <= self.suffix_first_percent <= 100):
            raise ValueError("percentages must be from 0 to 100")
        nested = any(left in right for left, right in permutations(self.sentinels, 2))
        overlapping = any(
            right.startswith(left[start:])
            for left, right in product(self.sentinels, repeat=2)
            for start in range(1, len(left))
        )
        if nested or overlapping:
            raise ValueError(
                "sentinels that hold or overlap each other cannot be found again"
            )


def fill_in_middle(
    docs: DataFrame, rule: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Return (doc_id, n_units, form, prefix_chars, middle_chars, output) for each row with an id.

    The SHA-256 of '<seed>:<doc_id>' determines both split points and the `form` ('psm', 'spm' or
    'plain'), so output is deterministic across task retries and duplicate rows. Equal split points
    give an empty middle. Plain texts pass through with null lengths. Null and empty texts produce
    empty plain output, and texts containing a sentinel also stay plain. Texts are indexed in full
    regardless of length. Other columns are ignored, empty input returns no rows, and there is no
    shuffle.
    """
    digest = F.sha2(
        F.concat(F.lit(f"{rule.seed}:"), F.col("doc_id").cast("string")), 256
    )
    cut_hash_a, cut_hash_b, sample_hash, layout_hash = (
        F.conv(F.substring(digest, 8 * group + 1, 8), 16, 10).cast("long")
        for group in range(4)
    )
    text = F.col("text")
    eligible = (text != "") & all_of(
        ~text.contains(marker) for marker in rule.sentinels
    )
    layout = F.when(layout_hash % 100 < rule.suffix_first_percent, "spm").otherwise(
        "psm"
    )
    form = F.when(eligible & (sample_hash % 100 < rule.percent), layout).otherwise(
        PLAIN
    )
    cuts = map_texts(partial(_cuts, rule.unit), CUTS, text, cut_hash_a, cut_hash_b)
    with_cuts = texts_by_id(docs).withColumns({"form": form, "cuts": cuts})
    lengths = [
        F.when(F.col("form") != PLAIN, F.col("cuts")[name]).alias(name)
        for name in ("prefix_chars", "middle_chars")
    ]
    return with_cuts.select(
        "doc_id", "cuts.n_units", "form", *lengths, _format_output(rule).alias("output")
    )


def restore_text(
    output: ColumnOrName, form: ColumnOrName, rule: InfillingConfig = InfillingConfig()
) -> Column:
    """Reconstruct the original text from the output of `fill_in_middle`."""
    markers = rule.sentinels._asdict()
    text = to_column(output)
    for name, layout in LAYOUTS.items():
        parts = {part: F.substring_index(output, markers[part], -1) for part in layout}
        for part, next_part in zip(layout, layout[1:]):
            parts[part] = F.substring_index(parts[part], markers[next_part], 1)
        restored = F.concat(parts["prefix"], parts["middle"], parts["suffix"])
        text = F.when(to_column(form) == name, restored).otherwise(text)
    return text


def index_units(texts: pa.Array, unit: str) -> tuple[RankIndex, np.ndarray]:
    """Return an index of unit boundaries in the concatenated texts, and each text boundary's rank.

    Offsets are in characters, and the last boundary is the end of the last text.
    """
    data, _ = flatten_bytes(texts)
    lead_bytes = data[data & 0xC0 != 0x80]
    bounds = lengths_to_bounds(pc.utf8_length(texts).fill_null(0).to_numpy())
    is_boundary = np.ones(len(lead_bytes) + 1, bool)
    if unit == "word":
        is_space = (lead_bytes == ord(" ")) | (
            lead_bytes - ord("\t") <= ord("\r") - ord("\t")
        )
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    elif unit == "line":
        is_boundary[1:] = lead_bytes == ord("\n")
    is_boundary[bounds] = True
    offsets = np.flatnonzero(is_boundary)
    return RankIndex.fit(offsets), np.searchsorted(offsets, bounds)


def _cuts(unit: str, texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    index, ranks = index_units(texts, unit)
    n_units = np.diff(ranks)
    cut_points = np.sort(
        [one.to_numpy() % (n_units + 1), other.to_numpy() % (n_units + 1)], axis=0
    )
    offsets = index.select(ranks[:-1] + np.vstack([np.zeros_like(n_units), cut_points]))
    columns = [n_units, *np.diff(offsets, axis=0)]
    return pa.StructArray.from_arrays(
        columns, ["n_units", "prefix_chars", "middle_chars"]
    )


def _format_output(rule: InfillingConfig) -> Column:
    text = F.col("text")
    markers = rule.sentinels._asdict()
    prefix_len, middle_len = (
        F.col("cuts")[name].cast("int") for name in ("prefix_chars", "middle_chars")
    )
    parts = {
        "prefix": F.left(text, prefix_len),
        "middle": F.substr(text, prefix_len + 1, middle_len),
        "suffix": F.substr(text, prefix_len + middle_len + 1),
    }
    output = text
    for name, layout in LAYOUTS.items():
        segments = [
            segment
            for part in layout
            for segment in (F.lit(markers[part]), parts[part])
        ]
        output = F.when(F.col("form") == name, F.concat(*segments)).otherwise(output)
    return output
