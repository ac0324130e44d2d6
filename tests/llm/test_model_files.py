"""Test that models give the same predictions after a save and load. All texts are synthetic."""

import pytest
from pyspark.sql.functions import array

from tablewright.llm.language_id import LanguageIdentifier
from tablewright.llm.model_files import load_model, save_model
from tablewright.llm.pii import SPANS_SCHEMA, PiiTagger, detect_pii
from tablewright.llm.quality import QualityModel
from tablewright.llm.url_filter import UrlModel, url_host, url_path

ROWS = [
    ("we met Ann there", "en", 2, [("name", 7, 10)], "http://news.example/", False),
    ("wir sahen nichts", "de", 0, [], "http://poker.example/", True),
]


@pytest.mark.parametrize(
    ("fit", "apply"),
    [
        (LanguageIdentifier.fit, lambda model: model.predict("text")),
        (
            lambda docs: QualityModel.fit(docs, docs),
            lambda model: model.score("text", 1),
        ),
        (
            lambda docs: PiiTagger.fit(docs, n_steps=20),
            lambda model: detect_pii("text", model),
        ),
        (
            UrlModel.fit,
            lambda model: model.block_probability(url_host("url"), url_path("url")),
        ),
    ],
)
def test_loaded_model_matches_fitted_model(spark, frame, tmp_path, fit, apply):
    fields = f"text string, lang string, grade int, spans {SPANS_SCHEMA}, url string, blocked boolean"
    docs = frame(
        [(doc_id, *ROWS[doc_id % 2]) for doc_id in range(20)], f"doc_id long, {fields}"
    ).coalesce(1)
    model, path = fit(docs), str(tmp_path / "model")
    save_model(spark, model, path)
    loaded_model = load_model(spark, path)
    results = docs.select(array(apply(model), apply(loaded_model))).distinct().collect()
    assert len(results) == 2 and all(
        expected == actual for ((expected, actual),) in results
    )
