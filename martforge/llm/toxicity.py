"""Toxicity grades by cumulative-link ordinal regression.

Severity is ordered: P(grade > k) = logistic(w . x - threshold k), with one
weight vector for all thresholds.  The features are a text's distinct words and
word beginnings, hashed; those that are much more common in texts above grade 0
count, by the logarithm of that ratio.  The model is fitted in numpy on a bounded sample of labelled
documents and sent to the executors, where every whole text is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from martforge.llm.corpus import read_table
from martforge.llm.features import word_buckets

BUCKETS = 1 << 18
#: Labelled documents that the model is fitted on, at most about so many.
SAMPLE = 12_000
#: A feature needs so many documents of the sample, and a log ratio above this.
LEAST_DOCUMENTS, LEAST_RATIO = 5, 2.0
STEPS, RATE, SHRINK = 300, 0.05, 0.1
#: Share of the sample's texts of grade 0 that may be called toxic.
FALSE_ALARMS = 0.005


class OrdinalModel(NamedTuple):
    weights: np.ndarray
    """one for each bucket"""
    thresholds: np.ndarray
    """ascending; one fewer than there are grades"""
    cut: float
    """texts that score higher are called toxic"""


def _chances(score: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """P(grade > k) for each text and threshold."""
    return 1 / (1 + np.exp(np.clip(thresholds[None, :] - score[:, None], -30, 30)))


def fit(features: list[np.ndarray], grades: np.ndarray) -> OrdinalModel:
    """Maximum likelihood with a ridge penalty, by gradient steps (Adam).

    Without two different grades to learn from, every text has grade 0.
    """
    if len(set(grades.tolist())) < 2:
        return OrdinalModel(np.zeros(BUCKETS, np.float32), np.array([30.0]), np.inf)
    n, cuts = len(grades), int(grades.max())
    words, owner = np.concatenate(features), np.repeat(np.arange(n), [len(f) for f in features])
    above, below = (np.bincount(words[side[owner]], minlength=BUCKETS)
                    for side in (grades > 0, grades == 0))
    ratio = (np.log((above + 0.5) / ((grades > 0).sum() + 1))
             - np.log((below + 0.5) / ((grades == 0).sum() + 1)))
    used = np.flatnonzero((above + below >= LEAST_DOCUMENTS) & (ratio > LEAST_RATIO))
    place = np.full(BUCKETS, -1)
    place[used] = np.arange(len(used))
    common = place[words] >= 0
    column, owner = place[words][common], owner[common]
    value = ratio[used][column]

    above = (grades[:, None] > np.arange(cuts)[None, :]).mean(axis=0).clip(1e-4, 1 - 1e-4)
    start = np.log((1 - above) / above)
    # the first threshold and the logarithms of the steps to the next keep their order
    steps = np.log(np.diff(start).clip(1e-2))
    params = np.concatenate([np.zeros(len(used)), start[:1], steps])
    mean, square = np.zeros_like(params), np.zeros_like(params)
    rows = np.arange(n)
    for t in range(1, STEPS + 1):
        weights, first, steps = np.split(params, [len(used), len(used) + 1])
        thresholds = np.cumsum(np.concatenate([first, np.exp(steps)]))
        chance = _chances(np.bincount(owner, weights[column] * value, n), thresholds)
        over = np.concatenate([np.ones((n, 1)), chance, np.zeros((n, 1))], axis=1)
        slope = over * (1 - over)
        likely = (over[rows, grades] - over[rows, grades + 1]).clip(1e-9)
        to_score = (slope[rows, grades] - slope[rows, grades + 1]) / likely
        to_cut = np.zeros((n, cuts + 2))
        to_cut[rows, grades] -= slope[rows, grades] / likely
        to_cut[rows, grades + 1] += slope[rows, grades + 1] / likely
        to_cut = to_cut[:, 1:-1].mean(axis=0)
        tail = np.cumsum(to_cut[::-1])[::-1]
        gradient = np.concatenate([
            np.bincount(column, to_score[owner] * value, len(used)) / n - SHRINK * weights,
            tail[:1], tail[1:] * np.exp(steps)])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        params = params + RATE * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.999**t)) + 1e-8)
    weights, first, steps = np.split(params, [len(used), len(used) + 1])
    full = np.zeros(BUCKETS, np.float32)
    full[used] = weights * ratio[used]
    clean = np.array([full[f].sum() for f, g in zip(features, grades, strict=True) if g == 0])
    return OrdinalModel(full, np.cumsum(np.concatenate([first, np.exp(steps)])),
                        float(np.quantile(clean, 1 - FALSE_ALARMS)) if len(clean) else -np.inf)


def train(docs: DataFrame, grades: DataFrame, key: str = "doc_id", text: str = "text",
          grade: str = "grade", sample: int = SAMPLE) -> OrdinalModel:
    """Fit on about ``sample`` documents that have a grade (0, 1, ...).

    The sample is drawn by a hash of the key on both sides before they are
    joined, so only sampled texts are exchanged.  Null grades are left out.
    """
    grades = grades.where(F.col(grade).isNotNull())
    labelled = grades.count()
    share = min(1.0, sample / max(1, labelled))
    kind = "string" if isinstance(docs.schema[key].dataType, StringType) else "long"
    drawn = F.pmod(F.xxhash64(F.col(key).cast(kind)), F.lit(1_000_000)) < int(share * 1_000_000)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in rows:
            found = [word_buckets(t.as_py(), BUCKETS).astype("<i4").tobytes()
                     for t in b.column(1).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(found, pa.binary())], ["grade", "words"])

    rows = (docs.where(drawn).select(key, text)
            .join(grades.where(drawn).select(key, F.col(grade).cast("int").alias("grade_")), key)
            .select("grade_", text).mapInArrow(batches, "grade int, words binary").toArrow())
    return fit([np.frombuffer(w, "<i4") for w in rows["words"].to_pylist()],
               rows["grade"].to_numpy().astype(np.int64))


def grade_texts(docs: DataFrame, model: OrdinalModel, text: str = "text",
                into: str = "toxicity") -> DataFrame:
    """``docs`` with the struct ``into``: expected severity, the likeliest
    grade, and whether the text scores above the model's cut.  A null text is
    graded like an empty one."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("severity double, grade int, toxic boolean")
    def scored(texts):
        import pandas as pd

        weights, thresholds, cut = sent.value
        score = np.array([weights[word_buckets(t and t.encode("utf-8", "replace"), BUCKETS)].sum()
                          for t in texts], float)
        over = _chances(score, thresholds)
        each = -np.diff(np.concatenate([np.ones((len(score), 1)), over, np.zeros((len(score), 1))],
                                       axis=1), axis=1)
        return pd.DataFrame({"severity": over.sum(axis=1), "grade": each.argmax(axis=1),
                             "toxic": score > cut})

    return docs.withColumn(into, scored(F.col(text)))


def severity_grades(labels: DataFrame) -> DataFrame:
    """``(doc_id, grade)``: 0 is not toxic, 1 toxic in a text that is otherwise
    good, 2 toxic in a poor one."""
    toxic = F.col("toxic") == 1
    return labels.select("doc_id", F.when(toxic & (F.col("quality") == 0), 2)
                         .when(toxic, 1).when(F.col("toxic") == 0, 0).alias("grade"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Severity of every document: doc_id, severity, grade and toxic."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    model = train(docs, severity_grades(read_table(spark, source_dir, "labels")))
    return grade_texts(docs, model).select("doc_id", "toxicity.*")
