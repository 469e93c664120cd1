import random
import zlib
from collections import Counter
from itertools import product

import numpy as np

from martforge.llm.resharding import cheapest_flow, reshard


def test_flow_costs_least():
    rng = random.Random(1)
    for _ in range(20):
        supply = [rng.randrange(4) for _ in range(2)]
        total = sum(supply)
        demand = [rng.randrange(total + 1), 0, 0]
        demand[1] = rng.randrange(total - demand[0] + 1)
        demand[2] = total - demand[0] - demand[1]
        cost = np.array([[rng.randrange(5) for _ in range(3)] for _ in range(2)], float)
        flow = cheapest_flow(supply, demand, cost)
        assert flow.sum(axis=1).tolist() == supply and flow.sum(axis=0).tolist() == demand
        first = [f for f in product(range(total + 1), repeat=3) if sum(f) == supply[0]
                 and all(x <= d for x, d in zip(f, demand))]
        best = min(sum(x * cost[0, j] + (demand[j] - x) * cost[1, j] for j, x in enumerate(f))
                   for f in first)
        assert (flow * cost).sum() == best


def test_equal_sizes_gapless_slots_and_few_moves(spark, documents, tmp_root):
    rng = random.Random(4)
    docs = documents([None, "", "ß" * 500, *("x" * rng.randrange(400) for _ in range(900))])
    path, out = f"{tmp_root}/docs", f"{tmp_root}/out"
    docs.repartition(10).write.parquet(path)
    table = spark.read.parquet(path)
    got = reshard(table, out, shards=4).select("*", "place.*").collect()
    sizes, slots = Counter(), {}
    for r in got:
        sizes[r[-2]] += len((r.text or "").encode()) + 1
        slots.setdefault(r[-2], []).append(r.slot)
    assert max(sizes.values()) - min(sizes.values()) < 450
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(slots) == 4
    content = lambda rows: Counter((r.doc_id, zlib.crc32((r.text or "").encode())) for r in rows)
    assert content(got) == content(docs.collect())
    # ten even files in four shards: two shards hold three, so a fifth moves at most
    assert spark.read.parquet(out).count() <= 7 * len(got) / 10


def test_any_column_name_is_free_to_use(documents, spark, tmp_root):
    docs = documents(["x" * i for i in range(90)]).withColumnsRenamed({"quality": "rows_", "mix": "blocks_"})
    docs.repartition(3).write.parquet(f"{tmp_root}/docs")
    got = reshard(spark.read.parquet(f"{tmp_root}/docs"), f"{tmp_root}/out", shards=4)
    assert got.columns == [*docs.columns, "place"] and got.count() == 90


def test_empty_table(spark, documents, tmp_root):
    documents([]).write.parquet(f"{tmp_root}/docs")
    assert reshard(spark.read.parquet(f"{tmp_root}/docs"), f"{tmp_root}/out").count() == 0
