"""Test the accuracy of the quality and language models on held-out data."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tablewright.llm import queries
from tablewright.llm.language_id import LanguageIdentifier
from tablewright.llm.quality import QualityModel
from tablewright.llm.training import sigmoid
from tests.comparing import assert_same_rows, to_tuples
from tests.llm.corpora import random_words

# Synthetic languages, including two families whose members differ by a single syllable.
SYLLABLES = {
    "da": "sk or en ul bø",
    "sv": "sk or en ul bö",
    "es": "ca ri to na ñe",
    "pt": "ca ri to na nhe",
    "zz": "ж ук да ли",
}


@pytest.fixture(scope="module")
def rated(frame):
    """Generate texts graded 1, 2, 3 or 5 by a cumulative logit model of two predictive words."""
    rng, rows = random.Random(0), []
    for doc_id in range(6_000):
        has_good_word = rng.random() < 0.5
        has_bad_word = rng.random() < 0.5
        words = random_words(rng, 20, 30) + [
            "lucid" if has_good_word else "w0",
            "drivel" if has_bad_word else "w1",
        ]
        tail_probs = sigmoid(
            3 * has_good_word - 2 * has_bad_word - np.array([-1.5, 0.5, 2])
        )
        grade = (1, 2, 3, 5)[np.sum(rng.random() < tail_probs)]
        rows.append(
            (doc_id, " ".join(words), grade, tail_probs[1], 1 + tail_probs @ [1, 1, 2])
        )
    return frame(rows, "doc_id long, text string, grade int, tail double, mean double")


def test_ordinal_regression_recovers_held_out_grades(rated, documents, awkward_rows):
    model = QualityModel.fit(rated, rated.where("doc_id >= 500"))
    assert list(model.grades) == [1, 2, 3, 5]
    assert np.diff(model.thresholds) == pytest.approx([2, 1.5], abs=0.15)
    scored_df = rated.where("doc_id < 500").withColumn(
        "scores", model.score("text", min_grade=3)
    )
    scores_pdf = scored_df.select("tail", "mean", "scores.*").toPandas()
    assert (scores_pdf.tail_probability - scores_pdf["tail"]).abs().mean() < 0.03
    assert (scores_pdf.expected_grade - scores_pdf["mean"]).abs().mean() < 0.1
    assert (scores_pdf.keep == (scores_pdf.tail_probability >= 0.5)).all()

    edge_case_scores = (
        documents(awkward_rows)
        .select(model.score("text", 3).alias("s"))
        .select("s.*")
        .collect()
    )
    assert (
        edge_case_scores[:3] == [(1, 0, False)] * 3
        and edge_case_scores[4] == edge_case_scores[-2]
    )
    assert all(1 <= row.expected_grade <= 5 for row in edge_case_scores)


def test_quality_model_generalises_to_unseen_word_forms(frame):
    """Every fifth text has a low grade and contains a unique inflection of a shared stem."""
    rng, rows = random.Random(0), []
    for doc_id in range(500):
        is_good = doc_id % 5 > 0
        words = [
            *random_words(rng, 20, 30),
            f"{'mellow' if is_good else 'grumble'}{doc_id}",
        ]
        rows.append((doc_id, " ".join(words), int(is_good)))
    docs = frame(rows, "doc_id long, text string, grade int")
    keep_col = QualityModel.fit(docs, docs.where("doc_id >= 100")).score("text", 1)[
        "keep"
    ]
    test_df = docs.where("doc_id < 100")
    assert_same_rows(
        test_df.select("doc_id", keep_col.cast("int")), test_df.drop("text")
    )


def test_texts_without_shared_features_fall_back_to_grade_priors(frame):
    docs = frame([(1, " ", 0), (2, "words", 1)], "doc_id long, text string, grade int")
    scores = QualityModel.fit(docs, docs).score("text", 1)
    assert_same_rows(
        docs.select("doc_id", scores["tail_probability"]), [(1, 0.0), (2, 0.5)]
    )


@pytest.mark.parametrize(
    ("ratings", "expected"),
    [
        ([], (None, 1.0, True)),
        ([(1, 0), (1, 0), (1, None), (None, 2), (7, 2)], (0.0, 0.0, False)),
    ],
)
def test_insufficient_ratings_produce_constant_model(
    frame, documents, ratings, expected
):
    docs = documents([(1, "some text")])
    score = QualityModel.fit(docs, frame(ratings, "doc_id long, grade int")).score(
        "text", 1
    )
    assert docs.select(score).first()[0] == expected
    assert documents([]).select(score).collect() == []


def test_rejects_low_quality_and_toxic_held_out_documents(spark, medium_dir):
    docs, labels = (
        queries.load(spark, medium_dir, name) for name in ("documents", "labels")
    )
    ratings = labels.selectExpr("doc_id", "quality + 1 - toxic AS grade")
    model = QualityModel.fit(docs, ratings.where("doc_id % 4 != 0"))
    test_df = docs.join(ratings.where("doc_id % 4 = 0"), "doc_id")
    keep_rate_col = avg(model.score("text", 2)["keep"].cast("int"))
    keep_rates = dict(test_df.groupBy(col("grade") == 2).agg(keep_rate_col).collect())
    assert keep_rates[True] > 0.97 and keep_rates[False] < 0.35
    assert queries.grade_documents(spark, medium_dir).dropna().count() == docs.count()


def test_distinguishes_languages_within_same_family(frame, documents, awkward_rows):
    rng, rows = random.Random(0), []
    for doc_id in range(600):
        lang = rng.choices(list(SYLLABLES), [10, 1, 3, 3, 1])[0]
        words = ["".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(25)]
        rows.append((doc_id, " ".join(words), lang))
    rows += [(600, None, "xx"), (601, "text", None), (None, "text", "yy"), rows[-1]]
    docs = frame(rows, "doc_id long, text string, lang string")
    model = LanguageIdentifier.fit(docs.where("doc_id >= 150 OR doc_id IS NULL"))
    langs_by_family = {
        family: classifier.classes for family, classifier in model.within_family.items()
    }
    assert langs_by_family == {
        "germanic": ("da", "sv"),
        "romance": ("es", "pt"),
        "zz": ("zz",),
    }
    test_df = docs.where("doc_id < 150")
    assert_same_rows(
        test_df.select("doc_id", model.predict("text").lang), test_df.drop("text")
    )

    edge_case_df = documents([(-1, "12 + 3 😀"), *awkward_rows]).select(
        model.predict("text").alias("p")
    )
    predictions = to_tuples(edge_case_df.select("p.*"))
    assert predictions[:4] == [("und", "und", 0.0)] * 4
    assert all(
        lang in SYLLABLES and 0 < score <= 1 for lang, _, score in predictions[4:]
    )


@pytest.mark.parametrize(("rows", "lang"), [([], "und"), ([(1, "la la", "es")], "es")])
def test_fewer_than_two_languages_produce_constant_prediction(
    frame, documents, rows, lang
):
    model = LanguageIdentifier.fit(frame(rows, "doc_id long, text string, lang string"))
    assert (
        documents([(1, "words")]).select(model.predict("text")).first()[0].lang == lang
    )
    assert documents([]).select(model.predict("text")).collect() == []


def test_predicts_languages_of_held_out_documents(spark, small_dir):
    docs = queries.load(spark, small_dir, "documents")
    result_pdf = (
        queries.predict_languages(spark, small_dir).join(docs, "doc_id").toPandas()
    )
    assert len(result_pdf) == docs.count() and 0.1 < result_pdf.held_out.mean() < 0.3
    assert (result_pdf.lang_pred == result_pdf.lang)[result_pdf.held_out].mean() > 0.95
