"""Language identification on held-out documents and made-up texts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from dxflow.llm import language


def test_held_out_documents_get_their_language(spark, small_dir):
    known = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select("doc_id", "lang")
    found = language.identify_documents(spark, small_dir).join(known, "doc_id").where("held_out")
    right, total = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert total > 200 and right > 0.98


def test_unseen_words_are_judged_by_their_letters():
    model = language.fit(["the thing that they thought", "le château que nous avons"], ["en", "fr"])
    assert model.predict("THOUGHTS")[0] == "en" and model.predict("l'eau, châteaux")[0] == "fr"
    assert model.predict("thing " * 100_000)[0] == "en"


def test_texts_without_evidence(spark):
    model = language.fit(["one two", "un deux"], ["en", "fr"])
    texts = [None, "", " 12 ½ _-!", "Ж", "one " + "z" * 50_000]
    docs = spark.createDataFrame([(text, "x", 5) for text in texts], "text string, lang_pred string, score int")
    found = [tuple(r) for r in language.identified(docs.coalesce(1), model).select("lang_pred", "score").collect()]
    assert found[:4] == [("und", 0.0)] * 3 + [("en", 0.5)] and found[4][0] == "en"
    assert language.fit([], []).predict("one") == ("und", 0.0)


def test_learning_skips_unknown_languages_and_ids(spark):
    rows = [(None, "uno", "es"), (2, "one", None), (3, None, "en")]
    assert language.fit_on_folds(spark.createDataFrame(rows, "doc_id long, text string, lang string")).languages == []
