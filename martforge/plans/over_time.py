"""Reports that set the tables at one time against those at another.

A feed row holds from the file that brought it until a newer file brings its
key again.  With both times on each row, the tables as they stood at any moment
come from one pass over the feeds, however many moments a report compares.

Stock files are snapshots: the few file dates are matched to days first, then
orders find their snapshot by a plain join on the day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from martforge.functions.money import cents, money_less, money_sum
from martforge.functions.parsing import utc_date
from martforge.operators import quality
from martforge.sources.feeds import ORDERS, PAYMENTS, PRODUCTS, Feed

#: The moment after all files, in microseconds like the others.
NOW = 2 ** 63 - 1
DAY = 86_400_000_000


def row_versions(raw: DataFrame, feed: Feed) -> DataFrame:
    """The newest row of every key after each file time that brought it, with
    ``since`` and ``until``: a table of the files before a moment ``t`` has the
    row if ``since < t <= until``.  Rows without a key are left out."""
    newest = quality.dedupe_newest(raw.where(F.col(feed.key).isNotNull()),
                                   [feed.key, "file_time"], feed.tiebreak)
    following = F.lead("file_time").over(Window.partitionBy(feed.key).orderBy("file_time"))
    return newest.withColumns({"since": F.unix_micros("file_time"),
                               "until": F.coalesce(F.unix_micros(following), F.lit(NOW))})


def _month_close(day: str) -> Column:
    """Midnight in UTC after the last day of a date's month."""
    return F.unix_date(F.add_months(F.trunc(day, "month"), 1)).cast("long") * DAY


def revenue_restatement(orders: DataFrame, payments: DataFrame, products: DataFrame) -> DataFrame:
    """Order rows and revenue of each month in the order fact of its close and
    in the current one, from the raw feeds.

    A month closes when the next one begins.  A later load prices its orders
    anew, adds late ones and follows corrections; ``revenue_change`` is what
    that made of the month's revenue.
    """
    o = quality.typed_orders(row_versions(orders, ORDERS)).where(F.col("order_date").isNotNull())
    moments = F.array_distinct(F.array(_month_close("order_date"), F.lit(NOW)))
    o = (o.select("order_id", "product_id", "quantity", "order_date", "since", "until",
                  F.explode(moments).alias("at"))
         .where((F.col("since") < F.col("at")) & (F.col("at") <= F.col("until")))
         .drop("since", "until"))

    def held(versions: DataFrame, key: str, *columns: str) -> DataFrame:
        v = versions.select(F.col(key).alias("_key"), *columns, "since", "until")
        fits = (F.col(key) == F.col("_key")) & (F.col("since") < F.col("at")) & (F.col("at") <= F.col("until"))
        return o.join(v, fits, "left").drop("_key", "since", "until")

    o = held(quality.typed_payments(row_versions(payments, PAYMENTS)), "order_id")
    o = held(quality.typed_products(row_versions(products, PRODUCTS)), "product_id", "price")
    amount, now = F.col("quantity").cast("double") * F.col("price"), F.col("at") == NOW
    months = o.groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        F.count(F.when(~now, 1)).alias("closing_orders"), F.count(F.when(now, 1)).alias("current_orders"),
        money_sum(F.when(~now, amount)).alias("closing"), money_sum(F.when(now, amount)).alias("current"))
    return months.select(
        "year", "month", "closing_orders", "current_orders", cents("closing").alias("closing_revenue"),
        cents("current").alias("current_revenue"),
        cents(money_less("current", "closing")).alias("revenue_change")).orderBy("year", "month")


def snapshot_files(raw_inventory: DataFrame) -> DataFrame:
    """``(number, source_file, day)`` of every stock file in the order of their
    times; a table of files, small beside the feed."""
    files = raw_inventory.select("source_file", "file_time").distinct()
    order = Window.orderBy("file_time", "source_file")
    return files.select(F.row_number().over(order).alias("number"), "source_file",
                        utc_date("file_time").alias("day"))


def last_file(days: DataFrame, files: DataFrame, day_before: bool) -> DataFrame:
    """``(order_date, number)``: the last stock file of each day in ``days`` or
    earlier, of an earlier day only if ``day_before``; null before the first.
    One row per calendar day and file passes through one window."""
    starts = files.select(F.date_add("day", int(day_before)).alias("order_date"), "number")
    both = days.select("order_date", F.lit(None).cast("int").alias("number")).distinct().unionByName(starts)
    order = Window.orderBy("order_date", F.asc_nulls_last("number"))
    return (both.select("order_date", F.max("number").over(order).alias("found"), "number")
            .where(F.col("number").isNull()).select("order_date", F.col("found").alias("number")))


def _units_by_day(orders: DataFrame) -> DataFrame:
    return (orders.where(F.col("order_date").isNotNull()).groupBy("order_date", "product_id")
            .agg(F.sum("quantity").alias("units")))


def warehouse_fill_rate(orders: DataFrame, raw_inventory: DataFrame) -> DataFrame:
    """Share of ordered units whose product was in stock in some warehouse, by
    the last stock file of a day before the order.

    A product that the file lacks was not in stock, whatever older files say.
    Orders before the first file are left out.
    """
    files = snapshot_files(raw_inventory)
    stocked = (quality.clean_inventory_per_file(raw_inventory).where(F.col("stock_quantity") > 0)
               .select("source_file", "product_id").distinct()
               .join(files, "source_file").select("number", "product_id", F.lit(True).alias("stocked")))
    sold = _units_by_day(orders)
    found = (sold.join(last_file(sold, files, day_before=True), "order_date").where("number IS NOT NULL")
             .join(stocked, ["number", "product_id"], "left"))
    ordered, filled = (F.coalesce(F.sum(x), F.lit(0)) for x in (
        F.col("units"), F.when(F.col("stocked"), F.col("units"))))
    exact = DecimalType(19, 0)
    return found.agg(ordered.alias("ordered_units"), filled.alias("in_stock_units")).withColumn(
        "fill_rate", F.round(F.try_divide(F.col("in_stock_units").cast(exact),
                                          F.col("ordered_units").cast(exact)), 4).cast("double"))


def stock_reconciliation(orders: DataFrame, raw_inventory: DataFrame) -> DataFrame:
    """Each product's stock change between two stock files against the units
    sold from the day of the first to the day before the second.

    Only stock rows that both files have, for the same product, are compared.
    ``unexplained_change`` is above 0 for restocks and below 0 for losses.
    """
    files = snapshot_files(raw_inventory)
    item = Window.partitionBy("inventory_id").orderBy("number")
    before = F.lag(F.struct("number", "product_id", "stock_quantity")).over(item)
    stock = (quality.clean_inventory_per_file(raw_inventory).join(files, "source_file")
             .select("number", "source_file", "product_id", "stock_quantity", before.alias("before"))
             .where((F.col("before.number") == F.col("number") - 1)
                    & (F.col("before.product_id") == F.col("product_id")))
             .groupBy("number", "source_file", "product_id")
             .agg(F.sum("before.stock_quantity").alias("opening_stock"),
                  F.sum("stock_quantity").alias("closing_stock")))
    sold = _units_by_day(orders)
    sold = (sold.join(last_file(sold, files, day_before=False), "order_date")
            .groupBy((F.col("number") + 1).alias("number"), "product_id")
            .agg(F.sum("units").alias("units_sold")))
    units = F.coalesce("units_sold", F.lit(0))
    return stock.join(sold, ["number", "product_id"], "left").select(
        "source_file", "product_id", "opening_stock", "closing_stock", units.alias("units_sold"),
        (F.col("closing_stock") - F.col("opening_stock") + units).alias("unexplained_change"))


#: Prices, and units of a product, that multiply without loss.
PRICE, UNITS = DecimalType(24, 12), DecimalType(13, 0)


def valid_prices(raw_products: DataFrame) -> DataFrame:
    """``(product_id, price, since, until)``: each finite price from its export's
    day to the next one's; the first also holds for all days before it.  Of two
    exports on one day the later file counts."""
    prices = (quality.clean_products_per_file(raw_products)
              .where(~F.isnan("price") & (F.col("price") < float("inf")))
              .groupBy("product_id", utc_date("file_time").alias("day"))
              .agg(F.max_by("price", F.struct("file_time", "source_file")).alias("price")))
    exports = Window.partitionBy("product_id").orderBy("day")
    return prices.select("product_id", "price",
                         F.when(F.lag("day").over(exports).isNotNull(), F.col("day")).alias("since"),
                         F.lead("day").over(exports).alias("until"))


def price_volume_effect(orders: DataFrame, raw_products: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's revenue change from one month to the next, split into what
    new prices and what other quantities made of it.

    Orders count at the price valid on their day.  The price effect of a product
    is its revenue less what its units would have brought at the average price
    of the month before; a product that did not sell in both months has only a
    volume effect.  Months after a month without any order are left out.

    Amounts are exact decimals.  Those of a product whose price is 1e12 or more
    are doubles, since no decimal type holds their products.
    """
    priced = F.coalesce(F.col("order_date") >= F.col("since"), F.lit(True)) & F.coalesce(
        F.col("order_date") < F.col("until"), F.lit(True))
    sold = _units_by_day(orders)
    prices = valid_prices(raw_products).withColumnRenamed("product_id", "_id")
    sold = sold.join(prices, (F.col("product_id") == F.col("_id")) & priced)
    month = F.year("order_date") * 12 + F.month("order_date") - 1
    amount = F.col("price").try_cast(PRICE) * F.col("units").try_cast(UNITS)
    months = sold.groupBy("product_id", month.alias("month")).agg(
        F.sum("units").alias("q"), F.sum(F.col("units") * F.col("price")).alias("d"),
        F.when(F.count(amount) == F.count(F.lit(1)), F.try_sum(amount)).alias("r")).checkpoint()

    now = months.select("product_id", "month", *[F.col(c).alias(f"{c}1") for c in "qdr"])
    before = months.select("product_id", (F.col("month") + 1).alias("month"),
                           *[F.col(c).alias(f"{c}0") for c in "qdr"])
    q1, q0, d1, d0 = (F.coalesce(c, F.lit(0)) for c in ("q1", "q0", "d1", "d0"))
    # a month without sales is an exact zero
    r1, r0 = (F.when(F.col(f"q{i}").isNull(), F.lit(0)).otherwise(F.col(f"r{i}")) for i in (1, 0))
    both = (q1 > 0) & (q0 > 0)
    at_old_price = r0.try_cast(PRICE) * q1.try_cast(UNITS) / F.nullif(q0, F.lit(0)).try_cast(UNITS)
    changes = now.join(before, ["product_id", "month"], "full_outer").select(
        "product_id", "month", (r1 - r0).alias("change"), (d1 - d0).alias("rough_change"),
        F.when(both, r1 - at_old_price).otherwise(F.lit(0)).alias("price"),
        F.when(both, d1 - d0 * q1 / F.nullif(q0, F.lit(0))).otherwise(F.lit(0.0)).alias("rough_price"))

    def total(exact: Column, rough: Column) -> Column:
        # the last digits of a quotient are noise that could move a half
        added = F.round(F.round(F.sum(exact), 8), 2).cast("double")
        return F.coalesce(added, F.lit(0.0)) + F.coalesce(F.sum(F.when(exact.isNull(), rough)), F.lit(0.0))

    change, price = F.col("change"), F.when(F.col("change").isNotNull(), F.col("price"))
    change = F.when(price.isNotNull(), change)
    ordered = months.select("month").distinct()
    follows = ordered.join(ordered.select((F.col("month") + 1).alias("month")), "month")
    return (changes.join(follows, "month", "left_semi")
            .join(products.select("product_id", "category"), "product_id", "left")
            .groupBy(F.floor(F.col("month") / 12).cast("int").alias("year"),
                     (F.col("month") % 12 + 1).cast("int").alias("month"), "category")
            .agg(total(change, F.col("rough_change")).alias("revenue_change"),
                 total(price, F.col("rough_price")).alias("price_effect"),
                 total(change - price, F.col("rough_change") - F.col("rough_price")).alias("volume_effect")))
