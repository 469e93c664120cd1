"""Stock transfers and product offers: their rules, and small cases by hand."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from martforge.plans import operations
from martforge.plans import queries as q


def _inventory(spark, balances):
    rows = [(p, w, max(b, 0), max(-b, 0)) for p, w, b in balances]
    return spark.createDataFrame(rows, "product_id string, warehouse_id string, stock_quantity int, reorder_level int")


def test_transfers_by_hand(spark):
    stock = _inventory(spark, [
        ("P1", "A", 5), ("P1", "B", -3), ("P1", "C", 4), ("P1", "D", -9),  # all surplus is used
        ("P2", "A", 7), ("P2", "B", -7),
        ("P3", "A", 10), ("P3", "B", -2), ("P3", "B", -1),                 # two rows of one warehouse
        ("P4", "A", 3), ("P4", "B", 0), ("P5", "A", -3)])
    assert sorted(map(tuple, operations.stock_transfer_plan(stock).collect())) == [
        ("P1", "A", "B", 3), ("P1", "A", "D", 2), ("P1", "C", "D", 4), ("P2", "A", "B", 7), ("P3", "A", "B", 3)]
    assert operations.stock_transfer_plan(stock.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_transfers_keep_their_rules(spark, folder):
    source = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    balance = defaultdict(Counter)
    for r in q.clean_inventory(spark, source).collect():
        balance[r.product_id][r.warehouse_id] += r.stock_quantity - r.reorder_level
    plan = defaultdict(list)
    for r in q.stock_transfer_plan(spark, source).collect():
        plan[r.product_id].append(r)
    for product, levels in balance.items():
        moves, left = plan.pop(product, []), Counter(levels)
        for r in moves:
            assert r.units > 0 and levels[r.from_warehouse] > 0 > levels[r.to_warehouse]
            left[r.from_warehouse] -= r.units
            left[r.to_warehouse] += r.units
        assert all(min(0, b) <= left[w] <= max(0, b) for w, b in levels.items())
        surplus, shortage = (sum(max(0, s * b) for b in levels.values()) for s in (1, -1))
        assert sum(r.units for r in moves) == min(surplus, shortage)
        taking_part = {w for r in moves for w in (r.from_warehouse, r.to_warehouse)}
        assert not moves or len(moves) < len(taking_part)
    assert not plan
