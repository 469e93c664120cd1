"""SimHash near-duplicates by a self-join of a binary trie.

A document's fingerprint has a bit set where most of its shingle hashes have
it.  Two fingerprints are linked if they differ in at most ``most_bits`` bits.
Texts with one fingerprint are first reduced to one entry, then the entries
are joined with themselves through a binary trie: pairs of nodes are followed
down together, differing bits add up, and a pair is dropped as soon as they
exceed the budget.

With a budget of three, at least one quarter of the bits is equal in any
linked pair.  So there is a trie for each quarter, which has that quarter at
its top; pairs that differ there are dropped at once, and each node below the
top is a piece of work of its own that Spark deals out.  A node with very many
entries is cut into chunks, and every two chunks meet in some piece.  A piece
returns links that join its groups, never all of their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.corpus import free_name, read_table
from martforge.operators.components import connected_components
from martforge.session import stage

SHINGLE = 3
MOST_BITS = 3
SEED = 42
BITS = 64
#: Entries below one node of the trie's top that are joined in one piece.
CHUNK = 10_000
#: Node pairs and shingles handled at once, which bounds a task's memory.
AT_ONCE = 1 << 20


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit integer.

    A-Z count as a-z.  Fewer words than a shingle form one shingle; a null
    text and one without words have fingerprint zero.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    line, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    stops = (ends[min(shingle, len(words)) - 1:] - 1).tolist()
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(stops), AT_ONCE):
        hashes = np.fromiter((xxhash.xxh64_intdigest(line[i:j], SEED) for i, j in
                              zip(starts[at:at + AT_ONCE], stops[at:at + AT_ONCE], strict=False)),
                             "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    packed = np.packbits(2 * ones > len(stops), bitorder="little")
    return int(packed.view("<i8")[0])


def with_fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text",
                      shingle: int = SHINGLE) -> DataFrame:
    """``(key, fingerprint)`` of every row, repeated rows included."""
    kind = docs.schema[key].dataType.simpleString()

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in rows:
            texts = b.column(1).cast(pa.binary())
            marks = pa.array([fingerprint(t.as_py(), shingle) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([b.column(0), marks], ["key", "fingerprint"])

    return docs.select(key, text).mapInArrow(batches, f"key {kind}, fingerprint long")


def trie_pairs(keys: np.ndarray, bounds: np.ndarray, top: int,
               most_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of ``keys`` that differ in at most ``most_bits`` bits.

    ``keys`` are unsigned 64-bit numbers, ascending and distinct between two
    ``bounds``, where the first ``top`` bits are equal.  A node is a range of
    keys with a common prefix.
    """
    ones: dict[int, np.ndarray] = {}

    def split(depth: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Where the keys of each node go over from bit 0 to bit 1."""
        if depth not in ones:
            bit = (keys >> np.uint64(BITS - 1 - depth)) & np.uint64(1)
            ones[depth] = np.concatenate([[0], np.cumsum(bit, dtype=np.int64)])
        return high - (ones[depth][high] - ones[depth][low])

    low, high = bounds[:-1], bounds[1:]
    wide = high - low > 1
    low, high = low[wide], high[wide]
    todo = [(top, low, high, low, high, np.zeros(len(low), np.int8))]
    while todo:
        depth, a0, a1, b0, b1, bits = todo.pop()
        if len(a0) > AT_ONCE:
            half = len(a0) // 2
            todo += [(depth, *(x[part] for x in (a0, a1, b0, b1, bits)))
                     for part in (slice(half), slice(half, None))]
            continue
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        i, j = a0[single], b0[single]
        near = (i != j) & (np.bitwise_count(keys[i] ^ keys[j]) <= most_bits)
        if near.any():
            yield i[near], j[near]
        a0, a1, b0, b1, bits = (x[~single] for x in (a0, a1, b0, b1, bits))
        if not len(a0):
            continue
        am, bm, same = split(depth, a0, a1), split(depth, b0, b1), a0 == b0
        below = [(a0, am, b0, bm, bits), (am, a1, bm, b1, bits), (a0, am, bm, b1, bits + 1),
                 tuple(x[~same] for x in (am, a1, b0, bm, bits + 1))]
        nodes = [np.concatenate(x) for x in zip(*below, strict=True)]
        live = (nodes[1] > nodes[0]) & (nodes[3] > nodes[2]) & (nodes[4] <= most_bits)
        todo.append((depth + 1, *(x[live] for x in nodes)))


def _joined(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Labels after the groups of each pair are made one, by smallest label."""
    while True:
        a, b = labels[i], labels[j]
        if (a == b).all():
            return labels
        low = np.minimum(a, b)
        np.minimum.at(labels, a, low)
        np.minimum.at(labels, b, low)
        while (labels[labels] != labels).any():
            labels = labels[labels]


def _link_pieces(most_bits: int, top: int):
    """Joins the pieces of a sorted partition; a piece may span batches."""

    def links(piece: np.ndarray, key: np.ndarray, node: np.ndarray) -> pa.RecordBatch:
        bounds = np.concatenate([[0], np.flatnonzero(np.diff(piece)) + 1, [len(piece)]])
        labels = np.arange(len(piece))
        for i, j in trie_pairs(key.view(np.uint64) ^ np.uint64(1 << 63), bounds, top, most_bits):
            labels = _joined(labels, i, j)
        far = labels != np.arange(len(labels))
        return pa.RecordBatch.from_arrays(
            [pa.array(node[far]), pa.array(node[labels[far]])], ["a", "b"])

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        for b in rows:
            held.append([c.to_numpy(zero_copy_only=False) for c in b.columns])
            if sum(len(h[0]) for h in held) < 5 * CHUNK:
                continue
            piece, key, node = (np.concatenate(x) for x in zip(*held, strict=True))
            whole = int(np.searchsorted(piece, piece[-1]))
            if whole:
                yield links(piece[:whole], key[:whole], node[:whole])
            held = [[piece[whole:], key[whole:], node[whole:]]]
        if held:
            yield links(*(np.concatenate(x) for x in zip(*held, strict=True)))

    return batches


def link_fingerprints(entries: DataFrame, most_bits: int = MOST_BITS,
                      chunk: int = CHUNK) -> DataFrame:
    """Links (a, b) that connect all nodes whose fingerprints are within
    ``most_bits`` bits of each other, directly or through others.

    ``entries`` has ``node`` (long) and ``fingerprint``, no fingerprint twice.
    """
    parts = most_bits + 1
    cuts = [BITS * k // parts for k in range(parts + 1)]
    top = min(b - a for a, b in zip(cuts, cuts[1:], strict=False))
    mark = F.col("fingerprint")
    turned = F.explode(F.array(*[
        F.struct(F.lit(k).alias("part"),
                 (F.shiftleft(mark, cut).bitwiseOR(F.shiftrightunsigned(mark, BITS - cut))
                  if cut else mark).alias("key"))
        for k, cut in enumerate(cuts[:-1])]))
    spread = (entries.select("node", turned.alias("t")).select("node", "t.*")
              .withColumn("head", F.shiftrightunsigned("key", BITS - top)))
    crowded = (spread.groupBy("part", "head").agg(F.count(F.lit(1)).alias("n"))
               .where(F.col("n") > chunk)
               .select("part", "head", F.ceil(F.col("n") / chunk).cast("int").alias("chunks")))
    own = F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1), lambda c: F.struct(
        F.least(c, own).alias("low"), F.greatest(c, own).alias("high")))
    pieces = (spread.join(crowded, ["part", "head"], "left")
              .withColumn("chunks", F.coalesce("chunks", F.lit(1)))
              .withColumn("meet", F.explode(meets))
              .select(F.xxhash64("part", "head", "meet").alias("piece"),
                      F.col("key").bitwiseXOR(F.lit(-1 << 63)).alias("key"), "node"))
    return (pieces.repartition("piece").sortWithinPartitions("piece", "key")
            .mapInArrow(_link_pieces(most_bits, top), "a long, b long"))


def near_duplicate_components(docs: DataFrame, key: str = "doc_id", text: str = "text",
                              shingle: int = SHINGLE, most_bits: int = MOST_BITS) -> DataFrame:
    """``(key, fingerprint, component)`` of every row of ``docs``.

    ``component`` is the smallest key (an integer) that can be reached over
    links between fingerprints, the row's own included, and null if no such row
    has a key.  Rows that share a key, or have none, are linked by their texts
    alone.  Null texts and texts without words share fingerprint zero, which
    links like any other.
    """
    marks = stage(with_fingerprints(docs.withColumn(key, F.col(key).cast("long")), key, text,
                                    shingle), "fingerprints")
    # nodes are numbered in order of their keys, which need not be distinct
    entries = stage(marks.groupBy("fingerprint").agg(F.min("key").alias("first"))
                    .sort(F.col("first").asc_nulls_last(), "fingerprint")
                    .withColumn("node", F.monotonically_increasing_id()), "entries")
    found = (connected_components(link_fingerprints(entries, most_bits), "a", "b")
             .join(entries.select(F.col("node").alias("component"), F.col("first").alias("lowest")),
                   "component"))
    groups = (entries.join(found, "node", "left")
              .select("fingerprint", F.when(F.col("component").isNull(), F.col("first"))
                      .otherwise(F.col("lowest")).alias("component")))
    return (marks.join(groups, "fingerprint")
            .select(F.col("key").alias(key), "fingerprint", "component"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                         shingle: int = SHINGLE, most_bits: int = MOST_BITS) -> DataFrame:
    """One row of each component, columns unchanged: one with the smallest key.

    Keys only decide which row stays.  They may be null, which counts as the
    largest, or repeat: rows are told apart by a number of their own.
    """
    row = free_name(docs, "row")
    numbered = stage(docs.sort(F.col(key).asc_nulls_last(), F.xxhash64(text))
                     .withColumn(row, F.monotonically_increasing_id()), "numbered")
    found = near_duplicate_components(numbered, row, text, shingle, most_bits)
    kept = found.where(F.col(row) == F.col("component")).select(row)
    return numbered.join(kept, row, "left_semi").select(*docs.columns)


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate group of every document: doc_id, fingerprint (16
    hexadecimal digits) and component_id."""
    docs = read_table(spark, source_dir, "documents")
    return near_duplicate_components(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))
