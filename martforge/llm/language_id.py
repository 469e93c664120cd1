"""Language identification: multinomial naive Bayes over hashed character runs.

Every task counts the runs of three characters per language in the texts that
it reads, Spark adds the counts up, and the logarithms of the probabilities,
one row per language and one column per bucket, go to all executors.  A
batch of texts is scored by summing the columns of its runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.corpus import read_table
from martforge.llm.features import character_grams

GRAM = 3
BUCKETS = 1 << 14
SMOOTHING = 0.5
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    prior: np.ndarray
    likelihood: np.ndarray
    """log P(bucket | language), one row per language"""


def count_grams(docs: DataFrame, text: str = "text", label: str = "lang") -> DataFrame:
    """``(lang, bucket, n)`` over all rows; bucket -1 has the number of texts."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for b in rows:
            names, texts = b.column(0).to_pylist(), b.column(1).to_pylist()
            known = list(dict.fromkeys(names))
            owner = np.array([known.index(x) for x in names], np.int64)
            found = np.zeros(len(known) * BUCKETS, np.int64)
            for number, bucket in character_grams(texts, GRAM, BUCKETS):
                found += np.bincount(owner[number] * BUCKETS + bucket, minlength=len(found))
            for k, name in enumerate(known):
                total = counts.setdefault(name, np.zeros(BUCKETS + 1, np.int64))
                total[1:] += found[k * BUCKETS:(k + 1) * BUCKETS]
                total[0] += int((owner == k).sum())
        for name, total in counts.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(at), pa.string()), pa.array(at - 1, pa.int32()),
                 pa.array(total[at])], ["lang", "bucket", "n"])

    labelled = docs.where(F.col(label).isNotNull() & F.col(text).isNotNull())
    return (labelled.select(F.col(label).cast("string"), text)
            .mapInArrow(batches, "lang string, bucket int, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")))


def train(docs: DataFrame, text: str = "text", label: str = "lang") -> LanguageModel:
    """Fit on all rows with a text and a label.  The driver receives one
    number for each language and bucket."""
    rows = count_grams(docs, text, label).toArrow()
    names = rows["lang"].to_pylist()
    languages = sorted(set(names))
    counts = np.zeros((len(languages), BUCKETS + 1))
    where = {x: k for k, x in enumerate(languages)}
    counts[[where[x] for x in names], rows["bucket"].to_numpy() + 1] = rows["n"].to_numpy()
    texts, grams = counts[:, 0], counts[:, 1:] + SMOOTHING
    return LanguageModel(languages, np.log(texts / max(1.0, texts.sum())),
                         np.log(grams / grams.sum(axis=1, keepdims=True)).astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text",
             into: str = "language") -> DataFrame:
    """``docs`` with the struct ``into``: the likeliest language and its
    posterior probability.  A null text, one without a letter, and every text
    if the model knows no language, get ``und`` and 0."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def scored(texts):
        import pandas as pd

        languages, prior, likelihood = sent.value
        texts = [None if t is None or not any(map(str.isalpha, t)) else t for t in texts]
        logs = np.tile(prior, (len(texts), 1))
        for number, bucket in character_grams(texts, GRAM, BUCKETS):
            for k in range(len(languages)):
                logs[:, k] += np.bincount(number, likelihood[k][bucket], len(texts))
        if not languages:
            return pd.DataFrame({"lang": [UNKNOWN] * len(texts), "score": 0.0})
        best = logs.argmax(axis=1)
        score = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
        none = np.array([t is None for t in texts], bool)
        return pd.DataFrame({"lang": np.where(none, UNKNOWN, np.array(languages, object)[best]),
                             "score": np.where(none, 0.0, score)})

    return docs.withColumn(into, scored(F.col(text)))


def held_out(key: str | Column) -> Column:
    """The fifth of the documents that no model learns from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document: doc_id, held_out, lang_pred, score."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    model = train(docs.where(~held_out("doc_id")))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out("doc_id").alias("held_out"),
        F.col("language.lang").alias("lang_pred"), "language.score")
