"""Licence detection in documents, using only DataFrame functions.

In addition to matching a few exact phrases, this joins text blocks to licence templates on
containment: the fraction of a template's tokens found in the block. Tokens are word bigrams, so
matching ignores line wrapping and comment markers but is sensitive to word order. The similarity
join is exact and prunes candidates as in PPJoin (Xiao et al., WWW 2008). With the tokens on both
sides sorted by ascending corpus frequency:

- prefix filter: a pair with enough overlap shares one of the first few tokens on each side;
- length filter: the block has at least as many template tokens as the minimum overlap;
- positional filter: enough tokens follow the first shared one, on both sides.

A template's stride is its length rounded up to a power of two. Its blocks are two strides long and
overlap by half, so any passage of its length fits entirely in the block in whose first half it
starts. The templates are passed as an in-memory parameter and broadcast.
"""

import json
import re
import string
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import pairwise
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.columns import all_of
from orderloom.llm.documents import texts_by_id
from orderloom.llm.license_templates import PHRASES, TEMPLATES
from orderloom.sources.workspace import materialize, working_space

# After lowercasing A to Z, every non-alphanumeric ASCII character is a word separator.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Licence names share this stride, so that a longer name can supersede one that is its prefix.
MIN_STRIDE = 8

Templates = Mapping[str, Sequence[str]]


class _Template(NamedTuple):
    label: str
    tokens: set[str]
    stride: int
    needed: int


def scan_licenses(
    docs: DataFrame,
    *,
    phrases: Mapping[str, str] = PHRASES,
    templates: Templates = TEMPLATES,
    threshold: float = 0.9,
) -> DataFrame:
    """Return the licence phrases and notices found in each row with a non-null id.

    - `n_words`: the word count, which is 0 for a null or empty text.
    - `phrases`: (word, label) for each phrase match, where `word` is its zero-based word offset.
    - `notices`: (word, words, label, containment, superseded) for each block and each label with a
      template that starts in the block's first half with containment of at least `threshold`.
      `word` and `words` are the block's offset and length. A notice is superseded if other labels
      in its block match a strict superset of its tokens, as CC BY-NC-SA does for CC BY-NC.

    Both arrays are sorted, and empty if nothing matches. Rows with duplicate ids are each scanned.
    Other columns are ignored, and empty input returns no rows. Texts of any length are split once
    and never shuffled; only counts and matches are.
    """
    min_containment = Fraction(str(threshold))
    compiled = [
        _compile_template(label, text, min_containment)
        for label, texts in templates.items()
        for text in texts
    ]
    if not (
        0 < min_containment <= 1
        and phrases
        and compiled
        and all(t.tokens for t in compiled)
    ):
        raise ValueError(
            "need phrases, templates of two words or more, and a threshold in (0, 1]"
        )
    vocabulary = sorted({token for template in compiled for token in template.tokens})
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    doc_words = texts_by_id(docs).select(
        "doc_id",
        F.xxhash64("text").alias("version"),
        F.array_remove(F.split(lowered, SEPARATORS), "").alias("words"),
    )
    with working_space(docs.sparkSession) as persist_result:
        scanned = materialize(
            doc_words.select(
                "doc_id",
                "version",
                F.size("words").cast("long").alias("n_words"),
                _phrase_positions(phrases).alias("phrases"),
                _token_positions(vocabulary).alias("hits"),
            )
        )
        notices = _aggregate_notices(
            _match_templates(
                scanned, compiled, _sort_tokens_by_frequency(scanned, vocabulary)
            )
        )
        return persist_result(
            scanned.join(notices, ["doc_id", "version"], "left").select(
                "doc_id",
                "n_words",
                "phrases",
                F.coalesce("notices", F.array()).alias("notices"),
            )
        )


def _split_words(text: str) -> list[str]:
    return [
        word for word in re.split(SEPARATORS, text.encode().lower().decode()) if word
    ]


def _compile_template(label: str, text: str, min_containment: Fraction) -> _Template:
    tokens = list(map(" ".join, pairwise(_split_words(text))))
    stride = max(MIN_STRIDE, 1 << (len(tokens) - 1).bit_length())
    return _Template(
        label, set(tokens), stride, ceil(min_containment * len(set(tokens)))
    )


def _array_literal(values: list, element_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def _phrase_positions(phrases: Mapping[str, str]) -> Column:
    def find_matches(words: list[str], label: str) -> Column:
        def matches_at(start: Column) -> Column:
            return all_of(
                F.get("words", start + i) == word for i, word in enumerate(words)
            )

        def build_match(start: Column) -> Column:
            return F.struct(
                start.cast("long").alias("word"), F.lit(label).alias("label")
            )

        last = F.when(F.array_contains("words", words[-1]), F.size("words")).otherwise(
            0
        )
        return F.transform(
            F.filter(F.sequence(F.lit(0), last), matches_at), build_match
        )

    return F.sort_array(
        F.concat(
            *[
                find_matches(_split_words(text), label)
                for text, label in phrases.items()
            ]
        )
    )


def _token_positions(vocabulary: list[str]) -> Column:
    """Return (word, token) for each template token occurrence; other tokens can't add overlap."""

    def match_token(word: Column, position: Column) -> Column:
        token = F.concat(word, F.lit(" "), F.get("words", position + 1))
        return F.when(
            token.isin(vocabulary),
            F.struct(position.alias("word"), token.alias("token")),
        )

    return F.array_compact(F.transform("words", match_token))


def _sort_tokens_by_frequency(scanned: DataFrame, vocabulary: list[str]) -> list[str]:
    """Sort template tokens by descending corpus frequency, collecting at most one row per token."""
    tokens = scanned.select(F.explode("hits.token").alias("token"))
    counts = dict(tokens.groupBy("token").count().collect())
    return sorted(vocabulary, key=lambda token: -counts.get(token, 0))


def _build_blocks(
    scanned: DataFrame, templates: list[_Template], order: list[str]
) -> DataFrame:
    """Build, for each stride, the blocks that have a token in their first half (`opening`).

    Tokens are encoded as their rank in `order`, so a descending sort puts the rarest first.
    `least` is the smallest overlap required by any template with that stride.
    """

    def rank_hit(hit: Column) -> Column:
        rank = F.array_position(_array_literal(order, "string"), hit["token"])
        return F.struct(hit["word"].alias("word"), rank.alias("rank"))

    def build_stride_blocks(stride: int) -> Column:
        def block_start(index: Column) -> Column:
            position = F.get("hits", index)["word"]
            return position - position % stride

        def get_ranks(index: Column, n_words: int) -> Column:
            window = F.slice("hits", index + 1, n_words)
            return F.filter(
                window, lambda hit: hit["word"] < block_start(index) + n_words
            )["rank"]

        def build_block(index: Column) -> Column:
            return F.struct(
                F.lit(stride).alias("stride"),
                F.lit(min_overlap).alias("least"),
                block_start(index).cast("long").alias("word"),
                get_ranks(index, stride).alias("opening"),
                F.sort_array(
                    F.array_distinct(get_ranks(index, 2 * stride)), asc=False
                ).alias("held"),
            )

        def starts_candidate_block(index: Column) -> Column:
            has_enough_hits = (
                F.get("hits", index + min_overlap - 1)["word"]
                < block_start(index) + 2 * stride
            )
            return has_enough_hits & ~block_start(index).eqNullSafe(
                block_start(index - 1)
            )

        min_overlap = min(t.needed for t in templates if t.stride == stride)
        return F.transform(
            F.filter(F.sequence(F.lit(0), F.size("hits")), starts_candidate_block),
            build_block,
        )

    all_blocks = F.concat(
        *map(build_stride_blocks, sorted({t.stride for t in templates}))
    )
    ranked = scanned.withColumn("hits", F.transform("hits", rank_hit))
    return ranked.select("doc_id", "version", F.inline(all_blocks))


def _match_templates(
    scanned: DataFrame, templates: list[_Template], order: list[str]
) -> DataFrame:
    """Return each (block, template) pair with enough overlap once, with its `shared` tokens."""
    rank_by_token = {token: rank for rank, token in enumerate(order, 1)}
    prefixes = []
    for label, tokens, stride, min_overlap in templates:
        ranks = sorted(map(rank_by_token.get, tokens), reverse=True)
        template = {
            "label": label,
            "stride": stride,
            "wanted": ranks,
            "needed": min_overlap,
        }
        prefix = enumerate(ranks[: len(ranks) - min_overlap + 1])
        prefixes += [
            template | {"rank": rank, "wanted_at": position}
            for position, rank in prefix
        ]
    schema = "label string, stride int, wanted array<long>, needed int, rank long, wanted_at int"
    prefix_index = scanned.sparkSession.range(1).select(
        F.inline(_array_literal(prefixes, f"struct<{schema}>"))
    )

    size = F.size("held")
    min_overlap = F.col("needed")
    prefix = F.slice("held", 1, F.greatest(size - F.col("least") + 1, F.lit(0)))
    max_overlap = F.least(
        size - F.col("held_at"), F.size("wanted") - F.col("wanted_at")
    )
    return (
        _build_blocks(scanned, templates, order)
        .select("*", F.posexplode(prefix).alias("held_at", "rank"))
        .join(F.broadcast(prefix_index), ["stride", "rank"])
        .filter((size >= min_overlap) & (max_overlap >= min_overlap))
        .withColumn("shared", F.array_intersect("held", "wanted"))
        .filter(
            (F.size("shared") >= min_overlap) & (F.array_max("shared") == F.col("rank"))
        )
        .filter(F.arrays_overlap("shared", "opening"))
        .withColumn("containment", F.size("shared") / F.size("wanted"))
    )


def _aggregate_notices(matches: DataFrame) -> DataFrame:
    """Aggregate matches into one array per text, with one notice per block and label."""

    def is_superseded(match: Column) -> Column:
        def supersedes(other: Column) -> Column:
            is_larger = F.size(other["shared"]) > F.size(match["shared"])
            is_superset = F.size(F.array_except(match["shared"], other["shared"])) == 0
            return (other["label"] != match["label"]) & is_larger & is_superset

        return F.exists("found", supersedes)

    def build_notice(label: Column) -> Column:
        label_matches = F.filter("found", lambda match: match["label"] == label)
        return F.struct(
            "word",
            (2 * F.col("stride")).alias("words"),
            label.alias("label"),
            F.array_max(label_matches["containment"]).alias("containment"),
            F.forall(label_matches, is_superseded).alias("superseded"),
        )

    notices = F.transform(F.array_distinct("found.label"), build_notice)
    return (
        matches.groupBy("doc_id", "version", "stride", "word")
        .agg(F.collect_set(F.struct("label", "containment", "shared")).alias("found"))
        .groupBy("doc_id", "version")
        .agg(F.sort_array(F.flatten(F.collect_list(notices))).alias("notices"))
    )
