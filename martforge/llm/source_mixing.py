"""Mixing sources to target weights by repeating documents.

One aggregate gives each source's words.  Weights turn the corpus budget into
a target per source, a source's rate is its target over its words, and every
document is emitted floor(rate) times plus one more copy drawn with the
fraction as its probability.  The draw is a hash of the document id and a
seed, so reruns agree and no rows are exchanged.  For each source the seed
that brings its words nearest to the target is taken from a short list, which
matters only where a source has few documents.
"""

from __future__ import annotations

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.corpus import free_name, read_table, word_count

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_REPEATS = 2.0
SEEDS = 32


class Share(NamedTuple):
    source: str | None
    source_size: int
    target: float


def share_out(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS,
              share: float = SHARE, most: float = MOST_REPEATS) -> list[Share]:
    """Targets that sum to ``share`` of all words, as far as repeats allow.

    Sources take the weights in turn, in code-point order with null last.  A
    source stops at ``most`` times its own words; what it cannot take goes to
    the others by weight, until none is above its limit.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, target = share * sum(sizes.values()), set(order), {}
    while open_:
        unit = left / sum(weight[s] for s in order if s in open_)
        full = {s for s in open_ if unit * weight[s] > most * sizes[s]}
        if not full:
            target |= {s: unit * weight[s] for s in open_}
            break
        target |= {s: most * sizes[s] for s in full}
        left = max(0.0, left - sum(target[s] for s in order if s in full))
        open_ -= full
    return [Share(s, sizes[s], float(target[s])) for s in order]


def _draw(key: str, text: str, seed: int | Column) -> Column:
    """A number in [0, 1) from the document's id, or else its text, and a seed."""
    seed = F.lit(seed) if isinstance(seed, int) else seed
    instead = F.when(F.col(key).isNull(), F.col(text))  # a null adds nothing to a hash
    return F.shiftrightunsigned(F.xxhash64(F.col(key), instead, seed), 11) / float(1 << 53)


def with_copies(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
                weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                most: float = MOST_REPEATS, into: str = "mix") -> DataFrame:
    """``docs`` with the struct ``into``: size, source_size, target, copies.

    The driver holds one row per source.  A null source is a source of its
    own.  A null or empty text has size 0, and a source without words takes
    none.  Rows that repeat an id take the same number of copies, as do rows
    without an id that repeat a text.
    """
    spark = docs.sparkSession
    s, n, own = (free_name(docs, f"{into}_{x}") for x in ("source", "size", "share"))
    sized = docs.withColumn(s, F.col(source)).withColumn(n, word_count(text))
    sums = {r[0]: int(r[1]) for r in sized.groupBy(s).agg(F.sum(n)).collect()}
    shares = share_out(sums, weights, share, most)

    def rated(rows: list[dict], seed_type: pa.DataType = pa.int32()) -> DataFrame:
        names = pa.schema([("source", pa.string()), ("source_size", pa.int64()),
                           ("target", pa.float64()), ("rate", pa.float64()), ("seed", seed_type)])
        table = spark.createDataFrame(pa.Table.from_pylist(rows, names))
        return table.select(F.struct("*").alias(own))

    rows = [x._asdict() | {"rate": x.target / x.source_size if x.source_size else 0.0, "seed": 0}
            for x in shares]
    rate = F.col(own)["rate"]
    extra = rate - F.floor(rate)
    same = lambda: F.col(s).eqNullSafe(F.col(own)["source"])
    tried = (sized.select(s, n, key, text).join(rated(rows), same())
             .groupBy(s).agg(*[F.sum(F.when(_draw(key, text, k) < extra, F.col(n)).otherwise(0))
                               for k in range(SEEDS)]).collect())
    drawn = {r[0]: r[1:] for r in tried}
    for row in rows:
        wanted = row["target"] - int(row["rate"]) * row["source_size"]
        row["seed"] = min(range(SEEDS), key=lambda k: abs(drawn[row["source"]][k] - wanted))
    copies = F.floor(rate) + (_draw(key, text, F.col(own)["seed"]) < extra).cast("long")
    return (sized.join(rated(rows), same(), "left")
            .withColumn(into, F.struct(F.col(n).alias("size"), F.col(own)["source_size"]
                                       .alias("source_size"), F.col(own)["target"].alias("target"),
                                       copies.alias("copies")))
            .drop(s, n, own))


def mix(docs: DataFrame, **how) -> DataFrame:
    """Every document as often as the mix takes it, columns unchanged."""
    plan, copy = free_name(docs, "mix"), free_name(docs, "copy")
    return (with_copies(docs, into=plan, **how)
            .withColumn(copy, F.explode(F.array_repeat(F.lit(0), F.col(plan)["copies"].cast("int"))))
            .drop(plan, copy))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the mix takes of every document: doc_id, size, source_size, target,
    taken (its words times its copies) and copies."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "source", "text")
    return with_copies(docs).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target",
        (F.col("mix.size") * F.col("mix.copies")).alias("taken"), "mix.copies")
