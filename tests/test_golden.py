"""Hand-derived results on the two-export fixture."""

import datetime as dt

from martforge.plans import analytics, reports
from martforge.plans.warehouse import Warehouse

from fixture_feeds import RUN2, raw_feeds

D1, D2 = dt.date(2026, 5, 1), dt.date(2026, 6, 1)


def _wh(spark):
    return Warehouse(spark, raw=raw_feeds(spark), run_ts=dt.datetime(2026, 6, 1, 7, 0))


def test_customer_dimension_after_two_exports(spark):
    dim = _wh(spark).customer_dimension()
    got = sorted((r.customer_id, r.city, r.state, r.effective_start_date, r.effective_end_date,
                  r.current_flag) for r in dim.collect())
    assert got == [
        ("C1", "Austin", "TX", D1, D2, "N"),
        ("C1", "Dallas", "TX", D2, None, "Y"),
        ("C2", "Boston", "MA", D1, None, "Y"),
        ("C4", None, "NY", D1, None, "Y"),
        ("C5", "Reno", "NV", D1, None, "Y"),
        ("C6", "Miami", "FL", D2, None, "Y"),
    ]
    stamps = {(r.customer_id, r.effective_start_date): r.processed_timestamp
              for r in dim.collect()}
    assert stamps[("C6", D2)] == RUN2


def test_fact_amounts_and_kpis(spark):
    w = _wh(spark)
    f = w.fact_orders()
    amounts = sorted(((r.order_id, r.total_amount) for r in f.collect()),
                     key=lambda x: (x[0], x[1] or -1))
    assert amounts == [("O1", 40.0), ("O1", 40.0), ("O2", 50.0), ("O3", 12.5), ("O4", None),
                       ("O5", 20.0), ("O8", 25.0)]
    assert reports.total_revenue(f).first()[0] == 187.5
    assert reports.total_orders(f).first()[0] == 7
    assert reports.average_order_value(f).first()[0] == 31.25
    assert [tuple(r) for r in reports.revenue_by_city(f).collect()] == [
        ("Dallas", 100.0), ("Boston", 50.0), ("Miami", 25.0), (None, 12.5)]
    assert [tuple(r) for r in reports.monthly_revenue(f).collect()] == [
        (2026, 5, 80.0), (2026, 6, 87.5), (None, None, 20.0)]
    assert [tuple(r) for r in reports.revenue_by_category(f).collect()] \
        == [("Home", 187.5, 6)]
    assert [tuple(r) for r in reports.revenue_by_state(f, w.current_customers()).collect()] == [
        ("TX", 100.0), ("MA", 50.0), ("FL", 25.0)]
    assert [tuple(r) for r in reports.city_revenue_share(f).collect()] == [
        ("Dallas", 53.33), ("Boston", 26.67), ("Miami", 13.33), (None, 6.67)]
    assert [tuple(r) for r in reports.orders_by_payment_status(f).collect()] == [
        ("FAILED", 1), ("PAID", 2), (None, 4)]


def test_low_stock_and_rejects(spark):
    w = _wh(spark)
    low = sorted((tuple(r) for r in reports.low_stock(w.fact_inventory()).collect()), key=repr)
    assert low == sorted([("Kettle", "W1", 5), (None, "W2", 0)], key=repr)
    counts = {f: w.rejects(f).count() for f in ("customers", "products", "orders", "payments",
                                                 "inventory")}
    assert counts == {"customers": 2, "products": 1, "orders": 2, "payments": 1,
                      "inventory": 2}
    # A row with a null date is both quarantined and loaded.
    assert w.clean("orders").where("order_id = 'O5'").count() == 1


def test_as_of_and_moves(spark):
    w = _wh(spark)
    from martforge.operators import scd
    may = {r.customer_id: r.city for r in scd.versions_as_of(w.customer_dimension(),
                                                               dt.date(2026, 5, 15)).collect()}
    assert may == {"C1": "Austin", "C2": "Boston", "C4": None, "C5": "Reno"}
    moves = [tuple(r) for r in scd.city_moves(w.customer_dimension()).collect()]
    assert moves == [("C1", "Austin", "TX", "Dallas", "TX", D2)]
    by_state = {r.state: r.revenue for r in analytics.revenue_by_state_at_order_time(
        w.fact_orders(), w.customer_dimension()).collect()}
    # O1 (May) is Austin/TX at order time; O2 (June) Boston; O8 Miami.
    assert by_state == {"TX": 80.0, "MA": 50.0, "FL": 25.0}


def test_options_off_by_default(spark):
    from martforge.operators import facts, scd
    w = _wh(spark)
    raw = raw_feeds(spark)["customers"]
    strict = scd.build_dimension(raw, null_safe=True)
    # C4 moved NY from state to city: a change only when nulls keep their place.
    assert strict.where("customer_id = 'C4'").count() == 2
    assert w.customer_dimension().where("customer_id = 'C4'").count() == 1
    one = facts.fact_orders(w.clean("orders"), w.current_customers(), w.product_dimension(),
                            w.clean("payments"), dt.datetime(2026, 6, 1), one_payment_per_order=True)
    assert one.where("order_id = 'O1'").count() == 1
    assert w.fact_orders().where("order_id = 'O1'").count() == 2


def test_optional_columns_may_be_missing(spark):
    from martforge.sources.feeds import MissingColumnError
    raw = raw_feeds(spark)
    raw["products"] = raw["products"].drop("brand")
    w = Warehouse(spark, raw=raw, run_ts=dt.datetime(2026, 6, 1, 7, 0))
    assert not w.has_column("products", "brand")
    assert w.clean("products").where("brand IS NOT NULL").count() == 0
    assert reports.total_revenue(w.fact_orders()).first()[0] == 187.5
    raw["orders"] = raw["orders"].drop("quantity")
    import pytest
    with pytest.raises(MissingColumnError):
        Warehouse(spark, raw=raw)
