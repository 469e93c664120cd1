"""Resharding by minimum-cost flow.

A stored table's files belong to shards.  Given the bytes in each shard and
the capacities wanted, a minimum-cost flow says how many bytes go from which
shard to which, so that as few as possible move.  Files that can stay whole
are left alone; the others are cut into blocks of rows, the blocks are dealt
out by the flow, and only those files are rewritten.

The driver sees a row for each file and each block, never the rows in them.  A
row's place in its shard is the shard's count before its file plus its
position in the file, so numbering needs neither a sort nor a shuffle.
"""

from __future__ import annotations

from heapq import heapify, heapreplace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from martforge.llm.corpus import free_name, read_table
from martforge.session import scratch_path

SHARDS = 8
#: Blocks that the files to be rewritten are cut into, one a file at least.
BLOCKS = 8192


def cheapest_flow(supply: list[int], demand: list[int], cost: np.ndarray) -> np.ndarray:
    """Amounts [i, j] that carry all supply to the demand at the least cost.

    Sums of supply and demand must agree.  Each step sends what it can along
    the cheapest path that is left, which may take back earlier amounts.  Costs
    are whole numbers.
    """
    flow = np.zeros(cost.shape, np.int64)
    left, free = np.array(supply, np.int64), np.array(demand, np.int64)
    while left.any():
        far, near = np.where(left > 0, 0.0, np.inf), np.full(len(free), np.inf)
        came, via = np.full(len(free), -1), np.full(len(left), -1)
        while True:
            there = far[:, None] + cost
            closer = there.min(axis=0) < near
            near[closer], came[closer] = there.min(axis=0)[closer], there.argmin(axis=0)[closer]
            back = np.where(flow > 0, near[None, :] - cost, np.inf)
            closer = back.min(axis=1) < far
            if not closer.any():
                break
            far[closer], via[closer] = back.min(axis=1)[closer], back.argmin(axis=1)[closer]
        end = int(np.where(free > 0, near, np.inf).argmin())
        path, j = [], end
        while True:
            i = int(came[j])
            path.append((i, j, 1))
            if via[i] < 0:
                break
            j = int(via[i])
            path.append((i, j, -1))
        amount = min(left[i], free[end], *[flow[a, b] for a, b, way in path if way < 0])
        for a, b, way in path:
            flow[a, b] += way * amount
        left[i] -= amount
        free[end] -= amount
    return flow


def _even(total: int, shards: int) -> list[int]:
    return [total * (k + 1) // shards - total * k // shards for k in range(shards)]


def _deal(blocks: list[tuple[int, int, int]], quotas: dict[int, int]) -> list[tuple[int, int, int]]:
    """(file, block, shard), largest blocks first, each to the shard that still
    lacks the most."""
    heap = [(-lacks, shard) for shard, lacks in quotas.items()]
    heapify(heap)
    dealt = []
    for size, file, block in sorted(blocks, reverse=True):
        lacks, shard = heap[0]
        dealt.append((file, block, shard))
        heapreplace(heap, (lacks + size, shard))
    return dealt


def reshard(docs: DataFrame, folder: str, shards: int = SHARDS, old_shards: int | None = None,
            capacities: list[int] | None = None, text: str = "text",
            into: str = "place") -> DataFrame:
    """``docs`` with the struct ``into``: its shard and its slot from 0 there.

    ``docs`` is a table read straight from its files, which belong to
    ``old_shards`` shards (``shards`` unless given) in turn, by path.  A row's
    size is the UTF-8 length of its text plus one, a null text's length being
    0.  ``capacities`` are in those bytes and equal unless given; sizes come as
    near to them as whole blocks allow.  Rewritten files go to ``folder``.
    """
    spark, old_shards = docs.sparkSession, old_shards or shards
    path, row, shard = (free_name(docs, f"{into}_{x}") for x in ("file", "row", "shard"))
    no, block, first, blocks, rows = (
        free_name(docs, f"{into}_{x}") for x in ("number", "block", "first", "blocks", "rows"))
    size = F.coalesce(F.octet_length(text), F.lit(0)) + 1

    def located(table: DataFrame) -> DataFrame:
        return table.select("*", F.col("_metadata.file_path").alias(path),
                            F.col("_metadata.row_index").alias(row))

    def small(rows: list[tuple], kinds: dict[str, pa.DataType]) -> DataFrame:
        columns = zip(*rows, strict=True) if rows else [()] * len(kinds)
        return spark.createDataFrame(pa.table(
            [pa.array(c, t) for c, t in zip(columns, kinds.values(), strict=True)], list(kinds)))

    files = sorted(tuple(r) for r in located(docs).groupBy(path)
                   .agg(F.count(F.lit(1)), F.sum(size)).collect())
    held = [sum(f[2] for f in files[s::old_shards]) for s in range(old_shards)]
    wanted = capacities or _even(sum(held), shards)
    flow = cheapest_flow(held, wanted, 1.0 - np.eye(old_shards, len(wanted)))

    stay, quotas = {}, []
    for s in range(old_shards):
        quota = {t: int(x) for t, x in enumerate(flow[s]) if x or t == s}
        for name, _, n in sorted(files[s::old_shards], key=lambda f: (-f[2], f[0])):
            if n <= quota.get(s, 0):
                stay[name], quota[s] = s, quota[s] - n
        quotas.append(quota)
    cut = [(k, f) for k, f in enumerate(files) if f[0] not in stay]

    def numbered(table: DataFrame, shard_of: DataFrame, keys: list[str]) -> DataFrame:
        """Slots from each file's number of rows."""
        counts = sorted(tuple(r) for r in shard_of.collect())
        seen, firsts = dict.fromkeys(range(len(wanted)), 0), []
        for s, name, n in counts:
            firsts.append((name, s, seen[s] + taken[s]))
            seen[s] += n
        for s, n in seen.items():
            taken[s] += n
        places = small(firsts, {path: pa.string(), shard: pa.int32(), first: pa.int64()})
        return table.join(places, keys).select(*docs.columns, F.struct(
            F.col(shard).alias("shard"), (F.col(first) + F.col(row)).alias("slot")).alias(into))

    taken = dict.fromkeys(range(len(wanted)), 0)
    whole = small([(stay[f[0]], f[0], f[1]) for f in files if f[0] in stay],
                  {"s": pa.int32(), "f": pa.string(), "n": pa.int64()})
    result = numbered(located(docs), whole, [path])
    if not cut:
        return result

    known = small([(f[0], k, -(-BLOCKS // len(cut)), f[1]) for k, f in cut],
                  {path: pa.string(), no: pa.int32(), blocks: pa.int32(), rows: pa.int64()})
    moving = (located(docs).join(known, path)
              .withColumn(block, F.floor(F.col(row) * F.col(blocks) / F.col(rows)).cast("int")))
    sizes: list[list] = [[] for _ in range(old_shards)]
    for k, b, n in moving.groupBy(no, block).agg(F.sum(size)).collect():
        sizes[k % old_shards].append((n, k, b))
    dealt = small([x for s in range(old_shards) for x in _deal(sizes[s], quotas[s])],
                  {no: pa.int32(), block: pa.int32(), shard: pa.int32()})
    (moving.join(dealt, [no, block]).repartitionByRange(shard, no, row)
     .select(*docs.columns, shard).write.partitionBy(shard).parquet(folder))
    written = located(spark.read.schema(StructType([*docs.schema, StructField(shard, IntegerType())])).parquet(folder))
    counts = written.groupBy(shard, path).agg(F.count(F.lit(1)))
    return result.unionByName(numbered(written, counts, [path, shard]))


def resharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document lies after its files were resharded to equal bytes:
    doc_id, size, text_crc32, law, shard, slot and grown_shard (always null:
    the law looks at sizes, so no shard is known for another shard count)."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    return reshard(docs, scratch_path(spark, "shards")).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"),
        "place.shard", "place.slot", F.lit(None).cast("int").alias("grown_shard"))
