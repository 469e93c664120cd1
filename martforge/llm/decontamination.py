"""Benchmark decontamination by greedy string tiling.

A benchmark passage counts as leaked if tiles, non-overlapping runs of words
that stand in both texts, cover most of it, in whatever order they come.  The
benchmark's runs of ``shortest`` words are the seeds: they are joined with
each document where it is read, and only passages that share enough seeds are
tiled.  Tiles are found longest first by running Karp-Rabin: all runs of one
length are compared by a rolling hash, matches are marked, and the length goes
down to ``shortest``.

The benchmark is the stated query set.  It travels to the executors in blocks
of bounded size, each of which meets all documents; documents are never
exchanged.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from martforge.llm.corpus import read_table

SHORTEST = 5
COVERAGE = 0.8
#: Benchmark text in one block, in bytes.
BLOCK_BYTES = 16 << 20
#: Length that the search for tiles starts with; longer matches raise it.
FIRST_LENGTH = 20
BASE, MODULUS = 1_000_003, (1 << 61) - 1
#: Stands for words that no passage has, and never matches.
OTHER = -1


class Leak(NamedTuple):
    item: int
    covered: int
    words: int
    tiles: int


def rolling_hashes(words: list[int], marked: bytearray, length: int) -> Iterator[tuple[int, int]]:
    """(start, hash) of each run of ``length`` known words without a mark."""
    top, value, run = pow(BASE, length, MODULUS), 0, 0
    for i, w in enumerate(words):
        if marked[i] or w == OTHER:
            value = run = 0
            continue
        value, run = (value * BASE + w + 1) % MODULUS, run + 1
        if run > length:
            value = (value - (words[i - length] + 1) * top) % MODULUS
        if run >= length:
            yield i - length + 1, value


def greedy_tiles(passage: list[int], text: list[int], shortest: int) -> list[tuple[int, int, int]]:
    """Tiles (start in passage, start in text, length), longest first."""
    in_passage, in_text, tiles = bytearray(len(passage)), bytearray(len(text)), []
    length = max(shortest, min(FIRST_LENGTH, len(passage)))
    while True:
        seen = defaultdict(list)
        for at, value in rolling_hashes(passage, in_passage, length):
            seen[value].append(at)
        matches = []
        for t, value in rolling_hashes(text, in_text, length) if seen else ():
            for p in seen.get(value, ()):
                if p and t and passage[p - 1] == text[t - 1] and not (
                        in_passage[p - 1] or in_text[t - 1]):
                    continue  # part of the match that starts a word earlier
                n = 0
                while (p + n < len(passage) and t + n < len(text) and passage[p + n] == text[t + n]
                       and not in_passage[p + n] and not in_text[t + n]):
                    n += 1
                if n >= length:
                    matches.append((n, p, t))
        longest = max(matches, default=(0,))[0]
        if longest > 2 * length:
            length = longest
            continue
        again = False
        for n, p, t in sorted(matches, key=lambda m: (-m[0], m[1], m[2])):
            if any(in_passage[p:p + n]) or any(in_text[t:t + n]):
                again = True  # what is left of it may still be a match
                continue
            in_passage[p:p + n] = in_text[t:t + n] = b"\1" * n
            tiles.append((p, t, n))
        if again:
            continue
        if length == shortest:
            return tiles
        length = max(shortest, length // 2)


class PassageIndex:
    """The seeds of one block of the benchmark.

    Passages with fewer than ``shortest`` words have no seed and never match.
    """

    def __init__(self, passages: list[tuple[int, bytes | None]], shortest: int, coverage: float):
        self.shortest, self.coverage = shortest, coverage
        self.number: dict[bytes, int] = {}
        self.passages, self.seeds = {}, defaultdict(list)
        for item, text in passages:
            words = [self.number.setdefault(w, len(self.number))
                     for w in (text or b"").lower().split()]
            if len(words) >= shortest:
                self.passages[len(self.passages)] = item, words
        for k, (_, words) in self.passages.items():
            for at in range(len(words) - shortest + 1):
                self.seeds[tuple(words[at:at + shortest])].append((k, at))

    def leaks(self, text: bytes | None) -> list[Leak]:
        """Passages that the text's tiles cover to ``coverage`` or more."""
        number, n = self.number, self.shortest
        words = np.array([number.get(w, OTHER) for w in text.lower().split()] if text else [], int)
        edges = np.flatnonzero(np.diff(np.concatenate([[0], words != OTHER, [0]]).astype(np.int8)))
        shared, kept = defaultdict(set), []
        for start, stop in edges.reshape(-1, 2)[np.diff(edges.reshape(-1, 2))[:, 0] >= n].tolist():
            run, spots = words[start:stop].tolist(), set()
            for at in range(len(run) - n + 1):
                for k, p in self.seeds.get(tuple(run[at:at + n]), ()):
                    shared[k].update(range(p, p + n))
                    spots.update(range(at, at + n))
            if spots:
                kept.append([w if i in spots else OTHER for i, w in enumerate(run)])
        found, joined = [], None
        for k, covered in shared.items():
            item, passage = self.passages[k]
            if len(covered) < self.coverage * len(passage):
                continue
            joined = joined or list(chain.from_iterable([*run, OTHER] for run in kept))
            tiles = greedy_tiles(passage, joined, n)
            total = sum(length for _, _, length in tiles)
            if total >= self.coverage * len(passage):
                found.append(Leak(item, total, len(passage), len(tiles)))
        return found


def _blocks(benchmark: DataFrame, item: str, text: str, shortest: int, coverage: float,
            block_bytes: int) -> Iterator[PassageIndex]:
    """The benchmark's indexes, one for each block of about ``block_bytes``."""
    size = F.coalesce(F.octet_length(text), F.lit(0)) + 16
    total = benchmark.agg(F.sum(size)).first()[0] or 0
    blocks = -(-total // block_bytes)
    for k in range(blocks):
        rows = (benchmark.where(F.pmod(F.xxhash64(item, text), F.lit(blocks)) == k)
                .select(item, F.col(text).cast("binary")).distinct().collect())
        yield PassageIndex([(r[0], r[1] and bytes(r[1])) for r in rows], shortest, coverage)


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
               item: str = "item_id", item_text: str = "text", shortest: int = SHORTEST,
               coverage: float = COVERAGE, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``(key, item, covered, words, tiles)``: a row for each leaked passage of
    each row of ``docs``.  Case is ignored; null texts have no leaks."""
    spark = docs.sparkSession
    kind = docs.schema[key].dataType.simpleString()
    item_kind = benchmark.schema[item].dataType
    schema = f"`{key}` {kind}, `{item}` {item_kind.simpleString()}, covered int, words int, tiles int"
    found = spark.createDataFrame([], schema)
    for index in _blocks(benchmark, item, item_text, shortest, coverage, block_bytes):
        sent = spark.sparkContext.broadcast(index)

        def batches(rows: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for b in rows:
                hits = [(i, *leak) for i, t in enumerate(b.column(1).cast(pa.binary()))
                        for leak in sent.value.leaks(t.as_py())]
                at, *rest = zip(*hits, strict=True) if hits else [()] * 5
                types = (to_arrow_type(item_kind), pa.int32(), pa.int32(), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).take(pa.array(at, pa.int64())),
                     *map(pa.array, rest, types)], [key, item, "covered", "words", "tiles"])

        found = found.unionByName(docs.select(key, text).mapInArrow(batches, schema))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                      item: str = "item_id", item_text: str = "text", shortest: int = SHORTEST,
                      coverage: float = COVERAGE, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The rows of ``docs`` without a leaked passage, columns unchanged."""
    at = docs.columns.index(text)
    for index in _blocks(benchmark, item, item_text, shortest, coverage, block_bytes):
        sent = docs.sparkSession.sparkContext.broadcast(index)

        def batches(rows: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for b in rows:
                yield b.filter(pa.array([not sent.value.leaks(t.as_py())
                                         for t in b.column(at).cast(pa.binary())], pa.bool_()))

        docs = docs.mapInArrow(batches, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leaked passages: doc_id, item_id, covered (words of the passage in
    tiles), words (of the passage), tiles and coverage."""
    docs, benchmark = (read_table(spark, source_dir, t) for t in ("documents", "benchmark"))
    return find_leaks(docs, benchmark).withColumn(
        "coverage", F.col("covered") / F.col("words"))
