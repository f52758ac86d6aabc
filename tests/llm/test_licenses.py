"""Test license scanning against hand-counted phrases and brute-force template matching."""

import random
import re
from itertools import pairwise

import pytest

from orderloom.llm.license_templates import PHRASES, TEMPLATES
from orderloom.llm.licenses import scan_licenses
from orderloom.llm.queries import license_findings
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text


def split(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def test_reports_phrase_matches_and_labels(spark):
    wrapped_notice = "/* This is free and\n * unencumbered software, released into the\n * public domain"
    rows = [
        (1, "The MIT_License; an apache\nLICENSE, and the mit license"),
        (2, "general public license"),
        (3, "mit licenses, submit license, MİT license, mit\xa0license"),
        (4, f"{generate_text(0, 100_000)} Licensed under CC BY-NC 4.0."),
        (5, f"All rights reserved. {wrapped_notice} MIT License"),
        (6, wrapped_notice.replace("This", "It")),
        (7, None),
        (8, "..."),
        (8, "All rights reserved"),
    ]
    docs = documents(spark, [*rows, rows[1], (None, "mit license")])
    assert sorted(license_findings(spark, {"documents": docs}).collect()) == [
        (1, 10, 3, 1, 8, "apache,mit", "apache,mit", 1.0),
        (2, 3, 1, 0, 0, "gpl", "gpl", 1.0),
        (2, 3, 1, 0, 0, "gpl", "gpl", 1.0),
        (3, 7, 0, None, None, "", "", 0.0),
        (4, 100_007, 0, None, None, "", "cc-by-nc", 1.0),
        (5, 16, 1, 14, 14, "mit", "all-rights-reserved,mit,unlicense", 1.0),
        (6, 11, 0, None, None, "", "unlicense", 9 / 10),
        (7, 0, 0, None, None, "", "", 0.0),
        (8, 0, 0, None, None, "", "", 0.0),
        (8, 3, 0, None, None, "", "all-rights-reserved", 1.0),
    ]


def test_labels_license_notices_without_false_positives(spark):
    # These sentences and notices are synthetic test data.
    expected_labels = {
        "Know your rights: not all seats on the train are reserved.": "",
        "The MIT student was released under caution after showing a driving license.": "",
        "Please send a cc by post, in version 4.0": "",
        "nd Licensed under CC BY-NC 4.0. nd sa": "cc-by-nc",
        "Licensed under CC BY-NC 3.0": "cc-by-nc",
        "Photo: CC BY 2.5": "cc-by",
        "CC BY-NC-SA 4.0": "cc-by-nc-sa",
        "CC BY-NC 4.0 or CC BY-NC-ND 4.0": "cc-by-nc,cc-by-nc-nd",
        "Creative Commons Attribution-Non-Commercial-No Derivative Works": "cc-by-nc-nd",
        "https://creativecommons.org/licenses/by-sa/3.0/": "cc-by-sa",
        "// SPDX-License-Identifier: GPL-3.0-or-later": "gpl",
        "# SPDX-License-Identifier: BSD-3-Clause": "bsd",
        TEMPLATES["mit"][1].replace("person", "body"): "mit",
    }
    texts = [
        f"{generate_text(0, offset)} {text}"
        for text in expected_labels
        for offset in range(17)
    ]
    findings = license_findings(
        spark, {"documents": documents(spark, enumerate(texts))}
    )
    assert [row.labels for row in sorted(findings.collect())] == [
        label for label in expected_labels.values() for _ in range(17)
    ]


def test_phrase_match_columns_agree_with_brute_force(spark):
    rng = random.Random(1)
    fragments = (
        "MIT mit Apache general Public LICENSE license é x".split() + [*"  -\n"] * 4
    )
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(200)]
    expected = []
    for doc_id, words in enumerate(map(split, texts)):
        matches = [
            (position, label)
            for position in range(len(words))
            for phrase, label in PHRASES.items()
            if words[position:][: len(phrase.split())] == phrase.split()
        ]
        positions = [position for position, _ in matches] or [None]
        labels = {label for _, label in matches}
        counts = doc_id, len(words), len(matches)
        expected.append(
            (*counts, positions[0], positions[-1], ",".join(sorted(labels)))
        )
    rows = license_findings(
        spark, {"documents": documents(spark, enumerate(texts))}
    ).collect()
    assert (
        sorted(row[:6] for row in rows) == expected
        and sum(row[2] for row in expected) > 50
    )


@pytest.mark.parametrize("threshold", [0.6, 0.9])
def test_filters_do_not_drop_matching_blocks(spark, spread, threshold):
    rng = random.Random(0)
    tokenized_templates = [
        (label, split(text)) for label, texts in TEMPLATES.items() for text in texts
    ]

    def generate_noisy_notice() -> str:
        """Generate filler text followed by a license template with words dropped at random."""
        drop_rate = rng.choice([0, 0.05, 0.1, 0.3])
        retained_words = [
            word
            for word in rng.choice(tokenized_templates)[1]
            if rng.random() >= drop_rate
        ]
        return f"{generate_text(rng.random(), rng.randrange(90))} {' '.join(retained_words)} "

    texts = EDGE_CASE_TEXTS + [
        generate_noisy_notice() + generate_noisy_notice() for _ in range(200)
    ]
    bigrams_by_doc = [list(pairwise(split(text))) for text in texts]
    expected = {}
    for label, words in tokenized_templates:
        template_bigrams = set(pairwise(words))
        stride = next(n for n in (8, 16, 32) if n >= len(words) - 1)
        for doc_id, doc_bigrams in enumerate(bigrams_by_doc):
            for start in range(0, len(doc_bigrams), stride):
                containment = len(
                    template_bigrams.intersection(
                        doc_bigrams[start : start + 2 * stride]
                    )
                ) / len(template_bigrams)
                key, first_half = (doc_id, start, 2 * stride, label), doc_bigrams[
                    start : start + stride
                ]
                if template_bigrams.intersection(first_half) and containment >= max(
                    threshold, expected.get(key, 0)
                ):
                    expected[key] = containment
    scanned = scan_licenses(
        documents(spark, enumerate(texts)), threshold=threshold
    ).collect()
    actual = [(row.doc_id, *notice[:4]) for row in scanned for notice in row.notices]
    assert sorted(actual) == sorted(
        (*key, containment) for key, containment in expected.items()
    )
    assert len(actual) > 200


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
