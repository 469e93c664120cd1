import os

import numpy as np
from pyspark.sql import functions as F

from martforge.llm import language_id, toxicity
from martforge.llm.corpus import read_table
from martforge.llm.features import character_grams


def test_grams_do_not_cross_texts_and_long_texts_are_whole():
    count = lambda texts: sum(len(b) for _, b in character_grams(texts, 3, 64))
    assert count(["ab", None, "", "abc"]) == 2 + 3
    assert count(["x" * 5_000_000]) == 5_000_000


def test_language_on_held_out_documents(spark, sf001, documents):
    docs = read_table(spark, sf001, "documents")
    got = language_id.document_languages(spark, sf001).join(docs, "doc_id").where("held_out")
    assert got.where(F.col("lang") == F.col("lang_pred")).count() >= 0.95 * got.count() > 0
    model = language_id.train(docs)
    odd = language_id.identify(documents([None, "", "12 %", "the and of"]), model).collect()
    assert [r.language.lang for r in odd[:3]] == ["und"] * 3 and odd[3].language.score <= 1
    nothing = language_id.train(docs.limit(0))
    assert {r.language.lang for r in language_id.identify(documents(["a b"]), nothing).collect()} == {"und"}


def test_grades_keep_their_order():
    rng = np.random.default_rng(0)
    grades = rng.integers(0, 3, 600)
    features = [np.unique(np.concatenate([rng.integers(100, 140, 12), [1] * min(g, 1), [2] * (g // 2)]))
                .astype(np.int64) for g in grades]
    model = toxicity.fit(features, grades)
    assert (np.diff(model.thresholds) > 0).all()
    score = np.array([model.weights[f].sum() for f in features])
    assert (np.searchsorted(model.thresholds, score) == grades).mean() > 0.95


def test_toxicity_on_documents_not_learned_from(spark, documents):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (read_table(spark, path, t) for t in ("documents", "labels"))
    grades = toxicity.severity_grades(labels)
    model = toxicity.train(docs, grades.where(F.crc32(F.col("doc_id").cast("string")) % 5 > 0))
    test = docs.join(labels.where(F.crc32(F.col("doc_id").cast("string")) % 5 == 0), "doc_id")
    got = toxicity.grade_texts(test.select("text", F.col("toxic").alias("label")), model)
    tally = dict(map(tuple, got.groupBy((F.col("label") * 2 + F.col("toxicity.toxic").cast("int")))
                     .count().collect()))
    assert tally.get(3, 0) >= 0.8 * (tally.get(3, 0) + tally.get(2, 0))
    assert tally.get(1, 0) <= 0.02 * tally[0]
    odd = toxicity.grade_texts(documents([None, ""]), model).select("toxicity.*").distinct().collect()
    assert len(odd) == 1 and not odd[0].toxic
    nothing = toxicity.train(docs, grades.limit(0))
    assert not toxicity.grade_texts(documents(["a"]), nothing).first().toxicity.toxic
