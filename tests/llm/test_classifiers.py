from __future__ import annotations

import numpy as np
import pytest

from clickpulse.llm import queries
from clickpulse.llm.languages import UNKNOWN, fit_languages, mixture
from clickpulse.llm.quality import fit_quality, hinge_fit, indicators
from tests.conftest import data_dir

DOCS = "doc_id bigint, text string, lang string, quality string, gram int"


def test_quality_of_held_out_documents(spark):
    folder = data_dir("sf0.01")
    labels = spark.read.parquet(folder + "/labels.parquet").where("quality is not null")
    rows = queries.quality_scores(spark, folder).join(labels, "doc_id").where("held_out").collect()
    assert len(rows) > 50 and all(0 <= r.score <= 1 for r in rows)
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.93


def test_quality_of_odd_rows_and_missing_classes(spark):
    docs = spark.createDataFrame([(1, None, None, "x", 1), (2, "", "en", None, None), (3, "good " * 9, "en", "", 0),
                                  (3, "good " * 9, "en", "", 0), (None, "bad***", None, None, None)], DOCS)
    labels = lambda rows: spark.createDataFrame(rows, "doc_id bigint, quality int, text string")
    for taught in ([], [(3, 1, "t")], [(1, 0, None), (2, None, None), (None, 1, ""), (3, 1, "t"), (9, 0, "")]):
        model = fit_quality(docs, labels(taught))
        scores = [r.s for r in docs.select(model.scores("text").alias("s")).collect()]
        assert len(scores) == 5 and all(0 <= s <= 1 for s in scores)
    assert fit_quality(docs.limit(0), labels([])).score("any") == pytest.approx(0.5)


def test_dual_coordinate_descent_separates_texts():
    texts = [indicators(t) for t in ["clean words here", "more clean words", "some *** junk $$$", "$$$ *** $$$"] * 5]
    good = np.array([True, True, False, False] * 5)
    weights, bias = hinge_fit(texts, good, np.ones(len(np.zeros(1 << 16)) + 1))
    margins = np.array([weights[t].sum() / np.sqrt(len(t)) + bias for t in texts])
    assert ((margins > 0) == good).all() and np.abs(margins).min() > 0.9


def test_languages_of_held_out_documents(spark):
    folder = data_dir("sf0.01")
    docs = spark.read.parquet(folder + "/documents.parquet").select("doc_id", "lang")
    rows = queries.text_languages(spark, folder).join(docs, "doc_id").where("held_out").collect()
    assert len(rows) > 200 and np.mean([r.lang == r.lang_pred for r in rows]) > 0.97


def test_mixed_and_odd_texts(spark):
    english = "the cat sat on the mat and this is what they thought about that weather "
    german = "der hund liegt auf dem sofa und schläft weil er heute sehr müde gewesen ist "
    taught = spark.createDataFrame([(k, t, lang, None, 1) for k, (t, lang) in enumerate(
        [(english * 3, "en"), (german * 3, "de"), (None, "en"), ("text", None)] * 3)], DOCS)
    model = fit_languages(taught)
    asked = [english, german, english * 6 + german * 2, None, "", "12 ... 34", "the " * 400_000]
    rows = [r.found for r in spark.createDataFrame([(t, "x") for t in asked], "text string, lang_pred string")
            .coalesce(1).select(model.languages("text").alias("found")).collect()]
    assert [r.lang_pred for r in rows] == ["en", "de", "en", UNKNOWN, UNKNOWN, UNKNOWN, "en"]
    assert rows[0].score == 1 and set(rows[2].mix) == {"en", "de"} and abs(rows[2].score - 0.75) < 0.1
    assert rows[3].score == 0
    assert fit_languages(taught.limit(0)).infer("any text") == {}


def test_mixture_proportions_follow_the_counts():
    likelihood = np.array([[1.0, 0.01], [0.01, 1.0]])
    share, _ = mixture(np.array([30, 10]), likelihood)
    assert share == pytest.approx([0.75, 0.25], abs=0.02)
