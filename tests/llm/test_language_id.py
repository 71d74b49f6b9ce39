"""Test language identification on held-out documents and against a pure-Python reference model."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from orbitsift.llm import language_id, queries
from orbitsift.llm.corpus import is_held_out, read_table
from orbitsift.llm.language_id import (
    UNSEEN_FREQUENCY,
    fit_language_model,
    identify_language,
)
from tests.llm.support import (
    documents,
    records,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

TRAINING_TEXTS = {
    "de": "Der Hund schläft, und die Katze läuft über die Straße zur Wohnung.",
    "en": "The dog is sleeping, and the cat is running over the street with nothing.",
    "ru": "Собака спит, а кошка бежит через улицу.",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [(None, text, lang) for lang, text in TRAINING_TEXTS.items()]
    rows += [(1, "never learned from", None), (2, None, "en")]
    return fit_language_model(
        with_conflicting_columns(documents(spark, rows, ", lang string")), max_order=3
    )


def features(word, order):
    return (
        [f" {word} "[i : i + order] for i in range(len(word) + 3 - order)]
        if order
        else [word]
    )


def extract_words(text):
    return re.findall(r"[^\W\d_]+", text.lower())


def plain_prediction(text):
    scores = Counter(dict.fromkeys(TRAINING_TEXTS, 0.0))
    words = extract_words(text)
    for word in words:
        for order in (0, 3, 2, 1):
            counts = {
                lang: Counter(
                    f
                    for train_word in extract_words(sample)
                    for f in features(train_word, order)
                )
                for lang, sample in TRAINING_TEXTS.items()
            }
            if known_features := [
                f for f in features(word, order) if any(c[f] for c in counts.values())
            ]:
                for lang, c in counts.items():
                    weights = [
                        math.log1p(c[f] / c.total() / UNSEEN_FREQUENCY)
                        for f in known_features
                    ]
                    scores[lang] += sum(weights) / len(known_features)
                break
    [(best_lang, best_score)] = scores.most_common(1)
    return best_lang, 1 / sum(
        math.exp((score - best_score) / len(words) ** 0.5) for score in scores.values()
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = read_table(spark, sample_dir, "documents")
    mislabelled_df = docs.withColumn(
        "lang", when(is_held_out(), "xx").otherwise(col("lang"))
    )
    mislabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    rows = collect_sorted_rows(queries.languages(spark, str(tmp_path)))
    true_labels = [doc["lang"] for doc in read_sample_table(sample_dir, "documents")]
    matches = [
        pred == lang
        for (_, held_out, pred, _), lang in zip(rows, true_labels, strict=True)
        if held_out
    ]
    assert len(matches) > len(rows) / 5 and sum(matches) / len(matches) >= 0.98
    assert all(0 <= score <= 1 for *_, score in rows)


def test_unseen_words_back_off_to_shorter_ngrams(spark, model):
    texts = [
        "THE Katze, the",
        "Zeitung",
        "walking",
        "улыбка",
        "q",
        "z9x",
        "日本語",
        "is die",
    ]
    rows = collect_sorted_rows(
        identify_language(documents(spark, list(enumerate(texts))), model)
    )
    expected = map(plain_prediction, texts)
    assert [row[2:] for row in rows] == [
        (lang, pytest.approx(p, rel=1e-5)) for lang, p in expected
    ]
    assert [row[2] for row in rows[:4]] == ["en", "de", "en", "ru"]


def test_handles_edge_cases_and_long_mixed_language_text(spark, model):
    long_text = "the dog " * 50_000 + "die Katze " * 100_000
    rows = [(None, text) for text in (None, "", " \n", "12 + 3 😀 ́")] + [
        (1, long_text)
    ] * 2
    docs = with_conflicting_columns(documents(spark, rows), "score", "lang_pred")
    predictions = records(identify_language(docs, model))
    prediction_counts = Counter((row["lang_pred"], row["score"]) for row in predictions)
    assert prediction_counts == {("und", 0.0): 4, ("de", 1.0): 2}
    assert identify_language(documents(spark, []), model).collect() == []


def test_predicts_undetermined_when_training_set_is_empty(spark):
    empty_model = fit_language_model(documents(spark, [], ", lang string"))
    predictions = identify_language(documents(spark, [(1, "a")]), empty_model)
    assert collect_sorted_rows(predictions) == [(1, "a", "und", 0)]


def test_enforces_sample_feature_and_language_limits(spark, monkeypatch):
    rows = [(n, chr(0x4E00 + n), "zh") for n in range(3000)] + [(0, "a", "en")]
    docs = documents(spark, rows, ", lang string")
    sampled_model = fit_language_model(docs, max_order=0, documents_per_language=100)
    assert Counter(sampled_model.language_numbers.tolist()) == {
        0: 1,
        1: pytest.approx(100, abs=40),
    }
    assert (
        len(fit_language_model(docs, max_order=0, features_per_order=7).features)
        == 1 + 7
    )
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="different values"):
        fit_language_model(docs)
