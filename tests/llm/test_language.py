"""Test language identification on synthetic languages, including closely related ones."""

import math
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderloom.llm.buffers import GOLDEN_GAMMA
from orderloom.llm.language import fit_languages
from orderloom.llm.queries import document_languages
from orderloom.llm.sampling import SampleLimits
from orderloom.llm.tables import in_fold
from tests.llm.corpora import documents, create_df_with_conflicts, words

ROMANCE_SYLLABLES = "la ra te do mi ca no sa pe vi".split()
GERMANIC_SYLLABLES = "sch ung ver ein ig ha ke st wo ju".split()
SYLLABLES = {
    "es": [*ROMANCE_SYLLABLES, "ción", "ño"],
    "pt-BR": [*ROMANCE_SYLLABLES, "ção", "nho"],
    "it": [*ROMANCE_SYLLABLES, "zione", "gno"],
    "de": [*GERMANIC_SYLLABLES, "keit", "ß"],
    "nl": [*GERMANIC_SYLLABLES, "heid", "ij"],
    "xx": "ка ло ми не пу".split(),
}
LANGUAGES = list(SYLLABLES)
SCHEMA = {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}


def generate_language_text(language: str, seed: int, count: int = 25) -> str:
    return " ".join(words(seed, count, SYLLABLES[language]))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (n, generate_language_text(LANGUAGES[n % 6], n), LANGUAGES[n % 6])
        for n in range(480)
    ]
    edge_case_rows = [
        (500, None, "de"),
        (501, "12 34", "digits"),
        (502, generate_language_text("it", 0), None),
        rows[0],
    ]
    return create_df_with_conflicts(spark, SCHEMA, rows + edge_case_rows)


@pytest.fixture(scope="module")
def model(docs):
    return fit_languages(docs)


def predict_languages(spark, model, texts):
    predictions = documents(spark, enumerate(texts)).select(
        "doc_id", model.identify(F.col("text"))
    )
    return [prediction for _, prediction in sorted(predictions.collect())]


def test_trains_pairwise_classifiers_only_within_language_families(model):
    assert [
        (family.name, family.languages, len(family.duels)) for family in model.families
    ] == [
        ("Germanic", ["de", "nl"], 1),
        ("Romance", ["es", "it", "pt-BR"], 3),
        ("xx", ["xx"], 0),
    ]


def test_classifies_held_out_documents_without_label_leakage(spark, docs):
    masked_docs = docs.withColumn(
        "lang", F.when(in_fold(2, of=4), "wrong").otherwise(F.col("lang"))
    )
    held_out = document_languages(spark, {"documents": masked_docs}).filter(
        "held_out AND doc_id < 480"
    )
    is_correct = [
        row.lang_pred == LANGUAGES[row.doc_id % 6] for row in held_out.collect()
    ]
    assert len(is_correct) > 100 and sum(is_correct) >= 0.99 * len(is_correct)


def test_prediction_uses_full_text_of_long_document(spark, model):
    (prediction,) = predict_languages(
        spark,
        model,
        [
            generate_language_text("de", 1, 5000)
            + generate_language_text("pt-BR", 2, 100_000)
        ],
    )
    assert prediction[:2] == ("pt-BR", "Romance") and 0.9 < prediction.score <= 1


def expected_prediction(model, text: str) -> tuple[str, str, float]:
    """Predict the family, then the language by one-vs-one voting, in pure Python."""
    data = f" {text.lower()} ".encode()
    ngrams = [
        data[i : i + size] for size in (2, 3, 4) for i in range(len(data) - size + 1)
    ]
    keys = (
        int.from_bytes(ngram.rjust(8, b"\0"), "little") | len(ngram) for ngram in ngrams
    )
    counts = Counter(key * int(GOLDEN_GAMMA) % 2**64 >> 48 for key in keys)

    def compute_margin(weights) -> float:
        return sum(
            float(weights[bucket]) * math.sqrt(n / len(ngrams))
            for bucket, n in counts.items()
        )

    family = max(model.families, key=lambda family: compute_margin(family.weights))
    language_margins = [[math.inf] for _ in family.languages]
    for (first, second), weights in family.duels.items():
        language_margins[first].append(compute_margin(weights))
        language_margins[second].append(-compute_margin(weights))
    best_margins = max(
        language_margins,
        key=lambda margins: (sum(margin > 0 for margin in margins), min(margins)),
    )
    score = math.prod(
        1 / (1 + math.exp(-4 * margin))
        for margin in (compute_margin(family.weights), min(best_margins))
    )
    return (
        family.languages[language_margins.index(best_margins)],
        family.name,
        pytest.approx(score, rel=1e-4),
    )


def test_predictions_match_reference_implementation(spark, model):
    texts = [
        generate_language_text(LANGUAGES[n % 6], 1000 + n, 1 + n % 7).title()
        for n in range(90)
    ]
    texts += [f"{first} {second}" for first, second in zip(texts, texts[1:])]
    assert predict_languages(spark, model, texts) == [
        expected_prediction(model, text) for text in texts
    ]


@pytest.mark.parametrize("bound", [SampleLimits(), SampleLimits(text_bytes=50_000)])
def test_learns_language_seen_only_in_very_long_texts(spark, bound):
    rows = [(n, generate_language_text("de", n), "de") for n in range(50)]
    rows += [(50 + n, generate_language_text("xx", n, 85_000), "xx") for n in range(2)]
    assert len(rows[-1][1].encode()) > 1 << 20
    model = fit_languages(create_df_with_conflicts(spark, SCHEMA, rows), bound)
    predictions = predict_languages(
        spark,
        model,
        [generate_language_text("xx", 99), generate_language_text("de", 99)],
    )
    assert [prediction.lang for prediction in predictions] == ["xx", "de"]


def test_texts_without_letters_are_undetermined(spark, model):
    *no_letters, single_letter, unseen_script = predict_languages(
        spark, model, [None, "", " \n", "1+2 🙂", "ß", "漢"]
    )
    assert set(no_letters) == {("und", None, 0.0)}
    assert (
        single_letter.lang == "de"
        and unseen_script.lang in LANGUAGES
        and 0 < unseen_script.score < 0.9
    )


@pytest.mark.parametrize("rows, expected", [([], "und"), ([(1, "solo", "it")], "it")])
def test_fits_with_zero_or_one_language(spark, rows, expected):
    model = fit_languages(create_df_with_conflicts(spark, SCHEMA, rows))
    assert [
        prediction.lang for prediction in predict_languages(spark, model, ["any text"])
    ] == [expected]


def test_empty_input_returns_no_rows(spark):
    assert (
        document_languages(
            spark, {"documents": create_df_with_conflicts(spark, SCHEMA, [])}
        ).collect()
        == []
    )
