"""Language identification by held-out accuracy and on odd rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from thali.llm import language

SCHEMA = "text string, lang string, doc string, score string"


def test_held_out_accuracy(spark, data_root):
    source = f"{data_root}/sf0.01"
    truth = spark.read.parquet(f"{source}/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, source).join(truth, "doc_id").toPandas()
    held = found[found["held_out"] & (found["lang_pred"] != "und")]
    assert len(found) == truth.count() and len(held) > 100
    assert (held["lang_pred"] == held["lang"]).mean() > 0.97
    assert found["score"].between(0, 1).all()


def test_labels_of_held_out_rows_are_not_learned(spark):
    rows = [(f"aaa abba baab {i}", "aa") for i in range(20)] + [(f"xyz zyx yxz {i}", "xx") for i in range(20)]
    model = language.fit_language_model(spark.createDataFrame(rows, "text string, lang string"))
    assert model.languages == ["aa", "xx"]
    assert model.predict("abba")[0] == "aa" and model.predict("ZYX!")[0] == "xx"
    assert (model.weights == 0).mean() > 0.9


def test_odd_rows_have_defined_results(spark):
    rows = [("aaa abba", "aa"), ("aaa abba", "aa"), ("xyz zyx", "xx"), ("xyz yyx", "xx"), (None, "aa"),
            ("", "xx"), ("123 ?!", None), ("abba " * 300_000, None), ("unlabelled xyz", None), ("퟿", None)]
    docs = spark.createDataFrame([(t, lang, "d", "s") for t, lang in rows], SCHEMA)
    model = language.fit_language_model(docs)
    found = {r["doc"]["text"]: r for r in language.identify(docs, model).collect()}
    for text in (None, "", "123 ?!"):
        assert (found[text]["lang_pred"], found[text]["score"]) == ("und", 0.0)
    assert found["abba " * 300_000]["lang_pred"] == "aa"
    kept = language.keep_identified(docs)
    assert kept.columns == docs.columns
    assert {r["text"] for r in kept.collect()}.isdisjoint({None, "", "123 ?!"})


def test_nothing_labelled_and_empty(spark):
    docs = spark.createDataFrame([("abc", None, "", ""), ("12", None, "", "")], SCHEMA)
    assert [r["text"] for r in language.keep_identified(docs).collect()] == ["abc"]
    assert language.keep_identified(docs.where(F.lit(False))).count() == 0


def test_temperature_softens_overconfident_scores():
    logits = np.array([[8.0, 0.0]] * 10)
    labels = np.array([0] * 7 + [1] * 3)
    assert language.fit_temperature(logits, labels) > 5
