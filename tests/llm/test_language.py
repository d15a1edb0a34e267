"""Tests for held-out language ID accuracy and rejection. The languages defined here are synthetic."""

import random

from pyspark.sql import functions as F

from siftwell.llm import queries, recipe
from siftwell.llm.language import drop_rejected, fit_language_model, identify_languages
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    table,
    with_conflicting_columns,
)
from tests.support import collect_rows

SYLLABLES = {
    "soft": "la li lo ma mi no na ra",
    "hard": "krt zug pff tsch bek dru",
    "greek": "λα μι νο ρα τε κυ",
    "unseen": "wy xq ъю 漢 字",
}


def generate_text(rng, language, n_words=60):
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def test_identifies_languages_of_held_out_sample_documents(spark, sample):
    labels = recipe.read_table(spark, sample, "documents").select("doc_id", "lang")
    held_out = (
        queries.predicted_languages(spark, sample)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    rows = held_out.collect()
    assert sum(row.lang_pred == row.lang for row in rows) >= 0.99 * len(rows) > 200
    assert sum(row.rejected for row in rows) <= 0.03 * len(rows)
    assert all(0 <= row.score <= 1 for row in rows)


def test_handles_multiple_scripts_label_noise_and_edge_case_texts(spark):
    rng = random.Random(1)
    training_specs = [("soft", "a")] * 60 + [("greek", "a")] * 30 + [("hard", "b")] * 60
    training_specs += [("hard", "a")] * 12 + [("unseen", None)] * 5
    rows = [
        (None, generate_text(rng, language), label)
        for language, label in training_specs
    ]
    rows += [rows[0], (1, None, "c"), (1, "123", "c")]
    model = fit_language_model(
        with_conflicting_columns(table(spark, rows)), sample_per_language=90
    )
    assert set(model.languages) == {"a", "b"}

    known_cases = [
        ("soft", "a", 60),
        ("greek", "a", 60),
        ("soft", "a", 3),
        ("hard", "b", 200_000),
    ]
    known_cases += [("hard", "b", 60)] * 30
    texts = [
        generate_text(rng, language, n_words) for language, _, n_words in known_cases
    ]
    texts += [generate_text(rng, "unseen"), None, "", "12 + 3 😀"]
    documents = with_conflicting_columns(table(spark, enumerate(texts))).withColumn(
        "score", F.lit("own")
    )
    predictions = identify_languages(documents, model).collect()
    assert [(row.lang_pred, row.rejected) for row in predictions[:-4]] == [
        (case[1], False) for case in known_cases
    ]
    assert predictions[-4].rejected and predictions[-4].lang_pred in ("a", "b")
    assert {(row.lang_pred, row.score, row.rejected) for row in predictions[-3:]} == {
        ("und", 0, True)
    }
    assert_conflicting_columns_preserved(predictions)
    assert collect_rows(drop_rejected(documents, model)) == collect_rows(documents)[:-4]


def test_model_without_training_data_rejects_only_texts_without_letters(spark):
    model = fit_language_model(table(spark, []))
    predictions = identify_languages(table(spark, [(1, "word"), (2, "42")]), model)
    assert collect_rows(predictions.select("lang_pred", "rejected")) == [
        ("und", False),
        ("und", True),
    ]
    assert identify_languages(table(spark, []), model).collect() == []
