"""Plain-SQL statements of what the core queries return.

Written for DuckDB over the raw feed tables registered as views under their
own names (``raw_customers`` ...).  They restate each query's rules in set
form, independently of the Spark plans, and the test-suite compares the two
on the same tables.  Each constant is named for the table it computes.
"""

_WS = "chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"


def _t(c: str) -> str:
    return f"trim({c}, {_WS})"


def _int(c: str) -> str:
    t = _t(c)
    return (f"(CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$') THEN "
            f"CASE WHEN regexp_extract({t}, '^[+-]?([0-9]*)', 1) = '' THEN 0 ELSE "
            f"TRY_CAST(regexp_extract({t}, '^([+-]?)', 1) || regexp_extract({t}, '^[+-]?([0-9]*)', 1)"
            f" AS INTEGER) END END)")


def _num(c: str) -> str:
    t = _t(c)
    return (f"(CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$') "
            f"THEN TRY_CAST({t} AS DOUBLE) "
            f"WHEN regexp_matches(lower({t}), '^[+-]?nan$') THEN 'NaN'::DOUBLE "
            f"WHEN regexp_matches(lower({t}), '^[+]?infinity$') THEN 'Infinity'::DOUBLE "
            f"WHEN lower({t}) = '-infinity' THEN '-Infinity'::DOUBLE END)")


def _date(c: str) -> str:
    t = _t(c)
    return (f"(CASE WHEN regexp_matches({t}, '(?s)^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([T ].*)?$') "
            f"THEN TRY_CAST(substr({t}, 1, 10) AS DATE) END)")


def _exact(c: str) -> str:
    return f"(CASE WHEN isfinite({c}) THEN CAST({c} AS DECIMAL(38,12)) END)"


def _rev(c: str) -> str:
    return f"CAST(ROUND(SUM({_exact(c)}), 2) AS DOUBLE)"


def _newest(table: str, key: str, others: list[str]) -> str:
    tb = ", ".join(f"{o} ASC NULLS LAST" for o in others)
    return (f"(SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key} "
            f"ORDER BY file_time DESC, source_file DESC, {tb}) AS _rn FROM {table}) WHERE _rn = 1)")


def _utc_date(c: str) -> str:
    return f"CAST(timezone('UTC', {c}) AS DATE)"


def _clock(*tables: str) -> str:
    parts = " UNION ALL ".join(f"SELECT max(file_time) AS t FROM {t}" for t in tables)
    return f"(SELECT max(t) FROM ({parts}))"


CLEAN_CUSTOMERS_SQL = f"""
SELECT customer_id, customer_name, email, city, state, gender, source_file, file_time
FROM {_newest('raw_customers', 'customer_id', ['customer_name', 'email', 'city', 'state', 'gender'])}
WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL AND email IS NOT NULL
"""

CLEAN_PRODUCTS_SQL = f"""
SELECT product_id, product_name, category, brand, price, source_file, file_time FROM (
  SELECT product_id, product_name, category, brand, {_num('price')} AS price, source_file, file_time
  FROM {_newest('raw_products', 'product_id', ['product_name', 'category', 'brand', 'price'])})
WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL
  AND price IS NOT NULL AND (isnan(price) OR price > 0)
"""

CLEAN_ORDERS_SQL = f"""
SELECT order_id, customer_id, product_id, quantity, order_date, source_file, file_time FROM (
  SELECT order_id, customer_id, product_id, {_int('quantity')} AS quantity,
         {_date('order_date')} AS order_date, source_file, file_time
  FROM {_newest('raw_orders', 'order_id', ['customer_id', 'product_id', 'quantity', 'order_date'])})
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
  AND quantity > 0
"""

CLEAN_PAYMENTS_SQL = f"""
SELECT payment_id, order_id, payment_status, payment_mode, source_file, file_time
FROM {_newest('raw_payments', 'payment_id', ['order_id', 'payment_status', 'payment_mode'])}
WHERE payment_id IS NOT NULL AND order_id IS NOT NULL AND payment_status IS NOT NULL
  AND payment_mode IS NOT NULL
"""

CLEAN_INVENTORY_SQL = f"""
SELECT inventory_id, product_id, warehouse_id, stock_quantity, reorder_level, last_updated,
       source_file, file_time FROM (
  SELECT inventory_id, product_id, warehouse_id, {_int('stock_quantity')} AS stock_quantity,
         {_int('reorder_level')} AS reorder_level, {_date('last_updated')} AS last_updated,
         source_file, file_time
  FROM {_newest('raw_inventory', 'inventory_id',
                ['product_id', 'warehouse_id', 'stock_quantity', 'reorder_level', 'last_updated'])})
WHERE inventory_id IS NOT NULL AND product_id IS NOT NULL AND warehouse_id IS NOT NULL
  AND stock_quantity >= 0 AND reorder_level >= 0
"""


def _reject(table: str, cols: list[str], noun: str) -> str:
    cond = " OR ".join(f"{c} IS NULL" for c in cols)
    return (f"SELECT *, 'Missing required {noun} fields' AS reject_reason, "
            f"CAST({_clock(table)} AS TIMESTAMPTZ) AS rejected_timestamp FROM {table} WHERE {cond}")


REJECT_CUSTOMERS_SQL = _reject("raw_customers", ["customer_id", "customer_name", "email"], "customer")
REJECT_PRODUCTS_SQL = _reject("raw_products", ["product_id", "product_name", "category", "price"],
                              "product")
REJECT_ORDERS_SQL = _reject("raw_orders", ["order_id", "customer_id", "product_id", "quantity",
                                           "order_date"], "order")
REJECT_PAYMENTS_SQL = _reject("raw_payments", ["payment_id", "order_id", "payment_status",
                                               "payment_mode"], "payment")
REJECT_INVENTORY_SQL = _reject("raw_inventory", ["inventory_id", "product_id", "warehouse_id",
                                                 "stock_quantity", "reorder_level",
                                                 "last_updated"], "inventory")

# Customer dimension: per (key, file) winning row; versions open where the
# hash differs from the key's previous complete event.
CUSTOMER_DIMENSION_LOAD_SQL = f"""
WITH ev AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, file_time, source_file
              ORDER BY customer_name ASC NULLS LAST, email ASC NULLS LAST, city ASC NULLS LAST,
                       state ASC NULLS LAST, gender ASC NULLS LAST) AS rn
    FROM raw_customers WHERE customer_id IS NOT NULL) WHERE rn = 1
    AND customer_name IS NOT NULL AND email IS NOT NULL),
h AS (
  SELECT *, sha256(concat_ws('||', customer_name, email, city, state)) AS record_hash,
         {_utc_date('file_time')} AS run_date FROM ev),
o AS (
  SELECT *, lag(record_hash) OVER (PARTITION BY customer_id ORDER BY file_time, source_file) AS prev
  FROM h),
v AS (SELECT * FROM o WHERE prev IS NULL OR prev <> record_hash)
SELECT customer_id, customer_name, email, city, state, gender, record_hash,
       run_date AS effective_start_date,
       lead(run_date) OVER (PARTITION BY customer_id ORDER BY file_time, source_file)
         AS effective_end_date,
       CASE WHEN lead(run_date) OVER (PARTITION BY customer_id ORDER BY file_time, source_file)
            IS NULL THEN 'Y' ELSE 'N' END AS current_flag,
       file_time AS processed_timestamp
FROM v
"""

CURRENT_CUSTOMERS_SQL = f"SELECT * FROM ({CUSTOMER_DIMENSION_LOAD_SQL}) WHERE current_flag = 'Y'"

PRODUCT_DIMENSION_LOAD_SQL = f"""
SELECT product_id, product_name, category, brand, price,
       CAST({_clock('raw_products')} AS TIMESTAMPTZ) AS processed_timestamp
FROM ({CLEAN_PRODUCTS_SQL})
"""

FACT_ORDERS_BUILD_SQL = f"""
SELECT o.order_id, o.customer_id, c.customer_name, c.email, c.city, c.state,
       o.product_id, p.product_name, p.category, p.price, o.quantity,
       CAST(o.quantity AS DOUBLE) * p.price AS total_amount,
       y.payment_id, y.payment_status, y.payment_mode, o.order_date,
       CAST(year(o.order_date) AS INTEGER) AS year, CAST(month(o.order_date) AS INTEGER) AS month,
       CAST({_clock('raw_customers', 'raw_products', 'raw_orders', 'raw_payments')} AS TIMESTAMPTZ)
         AS processed_timestamp
FROM ({CLEAN_ORDERS_SQL}) o
LEFT JOIN ({CLEAN_PAYMENTS_SQL}) y ON y.order_id = o.order_id
LEFT JOIN ({CLEAN_PRODUCTS_SQL}) p ON p.product_id = o.product_id
LEFT JOIN ({CURRENT_CUSTOMERS_SQL}) c ON c.customer_id = o.customer_id
"""

FACT_INVENTORY_BUILD_SQL = f"""
SELECT i.inventory_id, i.product_id, p.product_name, p.category, p.price, i.warehouse_id,
       i.stock_quantity, i.reorder_level, i.last_updated,
       CAST({_clock('raw_products', 'raw_inventory')} AS TIMESTAMPTZ) AS processed_timestamp
FROM ({CLEAN_INVENTORY_SQL}) i LEFT JOIN ({CLEAN_PRODUCTS_SQL}) p ON p.product_id = i.product_id
"""

_F = f"({FACT_ORDERS_BUILD_SQL})"
_P = f"({CLEAN_PRODUCTS_SQL})"
_C = f"({CURRENT_CUSTOMERS_SQL})"

TOTAL_REVENUE_SQL = f"SELECT {_rev('total_amount')} AS total_revenue FROM {_F}"
TOTAL_ORDERS_SQL = f"SELECT COUNT(order_id) AS total_orders FROM {_F}"
TOP_CUSTOMERS_SQL = (f"SELECT customer_id, {_rev('total_amount')} AS customer_spend FROM {_F} "
                     f"GROUP BY customer_id ORDER BY customer_spend DESC NULLS LAST, "
                     f"customer_id ASC NULLS LAST LIMIT 10")
REVENUE_BY_CITY_SQL = (f"SELECT city, {_rev('total_amount')} AS revenue FROM {_F} GROUP BY city "
                       f"ORDER BY revenue DESC NULLS LAST, city ASC NULLS LAST")
MONTHLY_REVENUE_SQL = (f"SELECT year, month, {_rev('total_amount')} AS revenue FROM {_F} "
                       f"GROUP BY year, month ORDER BY year ASC NULLS LAST, month ASC NULLS LAST")
REVENUE_BY_PAYMENT_METHOD_SQL = (
    f"SELECT payment_mode AS payment_method, COUNT(*) AS total_orders, "
    f"{_rev('total_amount')} AS revenue FROM {_F} GROUP BY payment_mode "
    f"ORDER BY revenue DESC NULLS LAST, payment_method ASC NULLS LAST")
REVENUE_BY_CATEGORY_SQL = (
    f"SELECT p.category, {_rev('f.total_amount')} AS revenue, COUNT(f.order_id) AS total_orders "
    f"FROM {_F} f JOIN {_P} p ON f.product_id = p.product_id GROUP BY p.category "
    f"ORDER BY revenue DESC NULLS LAST, category ASC NULLS LAST")
REVENUE_BY_BRAND_SQL = (
    f"SELECT p.brand, {_rev('f.total_amount')} AS revenue, COUNT(f.order_id) AS total_orders "
    f"FROM {_F} f JOIN {_P} p ON f.product_id = p.product_id GROUP BY p.brand "
    f"ORDER BY revenue DESC NULLS LAST, brand ASC NULLS LAST")
REVENUE_BY_GENDER_SQL = (
    f"SELECT c.gender, COUNT(DISTINCT f.customer_id) AS total_customers, "
    f"{_rev('f.total_amount')} AS revenue FROM {_F} f JOIN {_C} c ON f.customer_id = c.customer_id "
    f"GROUP BY c.gender ORDER BY revenue DESC NULLS LAST, gender ASC NULLS LAST")
AVERAGE_ORDER_VALUE_SQL = (f"SELECT CAST(ROUND(AVG({_exact('total_amount')}), 2) AS DOUBLE) "
                           f"AS average_order_value FROM {_F}")
BEST_MONTH_SQL = (f"SELECT * FROM ({MONTHLY_REVENUE_SQL}) ORDER BY revenue DESC NULLS LAST, "
                  f"year ASC NULLS LAST, month ASC NULLS LAST LIMIT 1")
ORDERS_BY_YEAR_SQL = (f"SELECT year, COUNT(order_id) AS total_orders FROM {_F} GROUP BY year "
                      f"ORDER BY year ASC NULLS LAST")
TOP_PRODUCTS_SQL = (
    f"SELECT p.product_name, COUNT(f.order_id) AS total_orders, {_rev('f.total_amount')} AS revenue "
    f"FROM {_F} f JOIN {_P} p ON f.product_id = p.product_id GROUP BY p.product_name "
    f"ORDER BY revenue DESC NULLS LAST, product_name ASC NULLS LAST LIMIT 10")
REVENUE_BY_STATE_SQL = (
    f"SELECT c.state, {_rev('f.total_amount')} AS revenue FROM {_F} f JOIN {_C} c "
    f"ON f.customer_id = c.customer_id GROUP BY c.state "
    f"ORDER BY revenue DESC NULLS LAST, state ASC NULLS LAST")
CITY_REVENUE_SHARE_SQL = f"""
WITH s AS (SELECT city, SUM({_exact('total_amount')}) AS s FROM {_F} GROUP BY city),
t AS (SELECT SUM(s) AS t FROM s)
SELECT city, CAST(CASE WHEN t <> 0 THEN ROUND(s * 100 / t, 2) END AS DOUBLE) AS revenue_percentage
FROM s, t ORDER BY revenue_percentage DESC NULLS LAST, city ASC NULLS LAST
"""
REVENUE_BY_PRODUCT_SQL = (f"SELECT product_name, SUM(total_amount) AS revenue FROM {_F} "
                          f"GROUP BY product_name ORDER BY revenue DESC NULLS LAST, "
                          f"product_name ASC NULLS LAST")
LOW_STOCK_SQL = (f"SELECT product_name, warehouse_id, stock_quantity FROM ({FACT_INVENTORY_BUILD_SQL}) "
                 f"WHERE stock_quantity < reorder_level")
ORDERS_BY_PAYMENT_STATUS_SQL = (f"SELECT payment_status, COUNT(*) AS total_orders FROM {_F} "
                                f"GROUP BY payment_status ORDER BY payment_status ASC NULLS LAST")

_O = f"({CLEAN_ORDERS_SQL})"
_Y = f"({CLEAN_PAYMENTS_SQL})"
_I = f"({CLEAN_INVENTORY_SQL})"
_FI = f"({FACT_INVENTORY_BUILD_SQL})"
_D = f"({CUSTOMER_DIMENSION_LOAD_SQL})"


def _norm(c: str) -> str:
    return f"upper({_t(c)})"


DAILY_REVENUE_SQL = (f"SELECT order_date, COUNT(*) AS total_orders, CAST(SUM(quantity) AS BIGINT) "
                     f"AS units, {_rev('total_amount')} AS revenue FROM {_F} GROUP BY order_date")

CATEGORY_MONTH_REVENUE_SQL = (f"SELECT year, month, category, COUNT(*) AS total_orders, "
                              f"{_rev('total_amount')} AS revenue FROM {_F} "
                              f"GROUP BY year, month, category")

REVENUE_ROLLUP_STATE_CITY_SQL = f"""
SELECT CASE GROUPING(state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'total' END
         AS level, state, city, {_rev('total_amount')} AS revenue
FROM {_F} GROUP BY ROLLUP (state, city)
"""

CUSTOMER_RFM_SQL = f"""
SELECT o.customer_id, CAST(DATE '2026-06-30' - max(o.order_date) AS INTEGER) AS recency_days,
       COUNT(DISTINCT o.order_id) AS frequency,
       {_rev('CAST(o.quantity AS DOUBLE) * p.price')} AS monetary
FROM {_O} o LEFT JOIN {_P} p ON o.product_id = p.product_id
WHERE o.order_date IS NOT NULL AND o.order_date <= DATE '2026-06-30'
GROUP BY o.customer_id
"""

_CM = f"""(SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS m
FROM {_O} WHERE order_date IS NOT NULL)"""
_FIRST = f"(SELECT customer_id, min(m) AS fm FROM {_CM} GROUP BY customer_id)"

COHORT_RETENTION_SQL = f"""
WITH a AS (
  SELECT f.fm AS cohort_month,
         CAST((year(c.m) - year(f.fm)) * 12 + month(c.m) - month(f.fm) AS INTEGER) AS month_offset,
         COUNT(*) AS active_customers
  FROM {_CM} c JOIN {_FIRST} f ON c.customer_id = f.customer_id GROUP BY 1, 2)
SELECT cohort_month, month_offset,
       CAST(max(CASE WHEN month_offset = 0 THEN active_customers END)
            OVER (PARTITION BY cohort_month) AS BIGINT) AS cohort_size,
       active_customers FROM a
"""

NEW_VS_RETURNING_BY_MONTH_SQL = f"""
SELECT CAST(year(c.m) AS INTEGER) AS year, CAST(month(c.m) AS INTEGER) AS month,
       COUNT(*) FILTER (WHERE c.m = f.fm) AS new_customers,
       COUNT(*) FILTER (WHERE c.m <> f.fm) AS returning_customers
FROM {_CM} c JOIN {_FIRST} f ON c.customer_id = f.customer_id GROUP BY 1, 2
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
SELECT category, rank, product_id, product_name, revenue FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST,
         product_id) AS INTEGER) AS rank
  FROM (SELECT p.category, f.product_id, p.product_name, {_rev('f.total_amount')} AS revenue
        FROM {_F} f JOIN {_P} p ON f.product_id = p.product_id
        GROUP BY p.category, f.product_id, p.product_name))
WHERE rank <= 3
"""

TOP_CUSTOMERS_PER_STATE_SQL = f"""
SELECT state, rank, customer_id, revenue FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY state ORDER BY revenue DESC NULLS LAST,
         customer_id) AS INTEGER) AS rank
  FROM (SELECT c.state, f.customer_id, {_rev('f.total_amount')} AS revenue
        FROM {_F} f JOIN {_C} c ON f.customer_id = c.customer_id GROUP BY c.state, f.customer_id))
WHERE rank <= 5
"""

_MONTHS = (f"(SELECT year, month, SUM({_exact('total_amount')}) AS s FROM {_F} "
           f"WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY year, month)")

RUNNING_MONTHLY_REVENUE_SQL = f"""
SELECT year, month, CAST(ROUND(s, 2) AS DOUBLE) AS revenue,
       CAST(ROUND(SUM(s) OVER (ORDER BY year, month ROWS UNBOUNDED PRECEDING), 2) AS DOUBLE)
         AS cumulative_revenue
FROM {_MONTHS}
"""

MONTH_OVER_MONTH_GROWTH_SQL = f"""
WITH m AS (SELECT *, year * 12 + month - 1 AS k FROM {_MONTHS})
SELECT a.year, a.month, CAST(ROUND(a.s, 2) AS DOUBLE) AS revenue,
       CAST(ROUND(b.s, 2) AS DOUBLE) AS previous_revenue,
       CAST(CASE WHEN b.s <> 0 THEN ROUND((a.s - b.s) * 100 / b.s, 2) END AS DOUBLE) AS growth_pct
FROM m a LEFT JOIN m b ON b.k = a.k - 1
"""

ORDER_VALUE_PERCENTILES_SQL = f"""
WITH v AS (SELECT category, total_amount AS a FROM {_F} WHERE isfinite(total_amount)),
r AS (SELECT category, a, row_number() OVER (PARTITION BY category ORDER BY a) AS i,
             COUNT(*) OVER (PARTITION BY category) AS n FROM v)
SELECT category, max(n) AS orders,
       min(a) FILTER (WHERE i * 100 >= n * 50) AS p50,
       min(a) FILTER (WHERE i * 100 >= n * 90) AS p90,
       min(a) FILTER (WHERE i * 100 >= n * 99) AS p99
FROM r GROUP BY category
"""

APPROX_TOP_PRODUCTS_SQL = (f"SELECT product_id, COUNT(*) AS order_count FROM {_O} "
                           f"GROUP BY product_id ORDER BY order_count DESC, product_id LIMIT 20")

PAYMENT_SUCCESS_RATE_BY_MODE_SQL = f"""
SELECT {_norm('payment_mode')} AS payment_mode, COUNT(*) AS attempts,
       COUNT(*) FILTER (WHERE {_norm('payment_status')} = 'PAID') AS paid,
       COUNT(*) FILTER (WHERE {_norm('payment_status')} = 'FAILED') AS failed,
       CAST(ROUND(CAST(COUNT(*) FILTER (WHERE {_norm('payment_status')} = 'PAID')
            AS DECIMAL(20, 0)) / COUNT(*), 4) AS DOUBLE) AS success_rate
FROM {_Y} GROUP BY 1
"""

_PER_ORDER = f"""(SELECT order_id, COUNT(*) AS payment_count,
  COUNT(*) FILTER (WHERE {_norm('payment_status')} = 'PAID') AS paid_count,
  COUNT(*) FILTER (WHERE {_norm('payment_status')} = 'FAILED') AS failed_count,
  arg_max({_norm('payment_status')}, (file_time, payment_id)) AS last_status
  FROM {_Y} GROUP BY order_id)"""

UNPAID_ORDERS_SQL = f"""
SELECT o.order_id, o.customer_id, o.order_date, COALESCE(y.payment_count, 0) AS payment_count,
       y.last_status
FROM {_O} o LEFT JOIN {_PER_ORDER} y ON o.order_id = y.order_id
WHERE COALESCE(y.paid_count, 0) = 0
"""

ORPHAN_PAYMENTS_SQL = (f"SELECT payment_id, order_id, payment_status, payment_mode FROM {_Y} y "
                       f"WHERE NOT EXISTS (SELECT 1 FROM {_O} o WHERE o.order_id = y.order_id)")

MULTI_PAYMENT_ORDERS_SQL = (f"SELECT y.order_id, y.payment_count, y.paid_count, y.failed_count "
                            f"FROM {_PER_ORDER} y WHERE y.payment_count >= 2 AND EXISTS "
                            f"(SELECT 1 FROM {_O} o WHERE o.order_id = y.order_id)")


def _orphans(rel: str, child: str, ref: str, parent: str, key: str) -> str:
    return (f"SELECT '{rel}' AS relation, COUNT(*) AS child_rows, "
            f"COUNT(*) FILTER (WHERE p.k IS NULL) AS orphan_rows, "
            f"COUNT(DISTINCT CASE WHEN p.k IS NULL THEN c.{ref} END) AS orphan_keys "
            f"FROM {child} c LEFT JOIN (SELECT DISTINCT {key} AS k FROM {parent}) p "
            f"ON c.{ref} = p.k")


REFERENTIAL_INTEGRITY_REPORT_SQL = " UNION ALL ".join([
    _orphans("orders.customer_id", _O, "customer_id", _C, "customer_id"),
    _orphans("orders.product_id", _O, "product_id", _P, "product_id"),
    _orphans("payments.order_id", _Y, "order_id", _O, "order_id"),
    _orphans("inventory.product_id", _I, "product_id", _P, "product_id"),
])

STOCK_BY_WAREHOUSE_SQL = f"""
SELECT warehouse_id, COUNT(*) AS items, CAST(SUM(stock_quantity) AS BIGINT) AS total_stock,
       COUNT(*) FILTER (WHERE stock_quantity < reorder_level) AS low_items,
       COUNT(*) FILTER (WHERE stock_quantity = reorder_level) AS at_level_items
FROM {_FI} GROUP BY warehouse_id
"""

STOCK_VALUE_BY_CATEGORY_SQL = (f"SELECT category, CAST(SUM(stock_quantity) AS BIGINT) AS units, "
                               f"{_rev('CAST(stock_quantity AS DOUBLE) * price')} AS stock_value "
                               f"FROM {_FI} GROUP BY category")

DAYS_OF_COVER_SQL = f"""
WITH h AS (SELECT product_id, CAST(SUM(stock_quantity) AS BIGINT) AS on_hand FROM {_I}
           GROUP BY product_id),
s AS (SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS u FROM {_O}
      WHERE order_date BETWEEN DATE '2026-06-30' - INTERVAL 27 DAY AND DATE '2026-06-30'
      GROUP BY product_id)
SELECT h.product_id, h.on_hand, COALESCE(s.u, 0) AS units_sold,
       CAST(CASE WHEN COALESCE(s.u, 0) <> 0 THEN
            ROUND(CAST(h.on_hand * 28 AS DECIMAL(30, 0)) / CAST(s.u AS DECIMAL(30, 0)), 1)
            END AS DOUBLE) AS days_of_cover
FROM h LEFT JOIN s ON h.product_id = s.product_id
"""

LOW_STOCK_BY_PRODUCT_SQL = f"""
SELECT product_id, max(product_name) AS product_name, COUNT(DISTINCT warehouse_id) AS warehouses,
       COUNT(DISTINCT CASE WHEN stock_quantity < reorder_level THEN warehouse_id END)
         AS low_warehouses,
       CAST(SUM(stock_quantity) AS BIGINT) AS total_stock,
       CAST(SUM(reorder_level) AS BIGINT) AS total_reorder_level
FROM {_FI} GROUP BY product_id HAVING COUNT(*) FILTER (WHERE stock_quantity < reorder_level) > 0
"""

_INV_PER_FILE = _newest("raw_inventory", "inventory_id, source_file",
                        ["product_id", "warehouse_id", "stock_quantity", "reorder_level",
                         "last_updated"])

STOCK_MOVEMENTS_SQL = f"""
WITH c AS (SELECT inventory_id, source_file, file_time, {_int('stock_quantity')} AS s,
                  {_int('reorder_level')} AS r, product_id, warehouse_id FROM {_INV_PER_FILE}),
k AS (SELECT * FROM c WHERE inventory_id IS NOT NULL AND product_id IS NOT NULL
      AND warehouse_id IS NOT NULL AND s >= 0 AND r >= 0)
SELECT inventory_id, {_utc_date('file_time')} AS snapshot_date, s AS stock_quantity,
       lag(s) OVER (PARTITION BY inventory_id ORDER BY file_time, source_file) AS previous_stock,
       s - lag(s) OVER (PARTITION BY inventory_id ORDER BY file_time, source_file) AS stock_change
FROM k
"""

_PROD_PER_FILE = _newest("raw_products", "product_id, source_file",
                         ["product_name", "category", "brand", "price"])

PRODUCT_PRICE_HISTORY_SQL = f"""
WITH c AS (SELECT product_id, product_name, category, source_file, file_time,
                  {_num('price')} AS price FROM {_PROD_PER_FILE}),
k AS (SELECT * FROM c WHERE product_id IS NOT NULL AND product_name IS NOT NULL
      AND category IS NOT NULL AND price IS NOT NULL AND (isnan(price) OR price > 0))
SELECT product_id, {_utc_date('file_time')} AS export_date, price,
       lag(price) OVER (PARTITION BY product_id ORDER BY file_time, source_file) AS previous_price,
       price - lag(price) OVER (PARTITION BY product_id ORDER BY file_time, source_file)
         AS price_change
FROM k
"""


def _per_file(feed: str, cols: list[str]) -> str:
    bad = " OR ".join(f"{c} IS NULL" for c in cols)
    return (f"SELECT '{feed}' AS feed, source_file, max(file_time) AS file_time, "
            f"COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE {bad}) AS rejected_rows "
            f"FROM raw_{feed} GROUP BY source_file")


REJECT_COUNTS_BY_FILE_SQL = " UNION ALL ".join([
    _per_file("customers", ["customer_id", "customer_name", "email"]),
    _per_file("products", ["product_id", "product_name", "category", "price"]),
    _per_file("orders", ["order_id", "customer_id", "product_id", "quantity", "order_date"]),
    _per_file("payments", ["payment_id", "order_id", "payment_status", "payment_mode"]),
    _per_file("inventory", ["inventory_id", "product_id", "warehouse_id", "stock_quantity",
                            "reorder_level", "last_updated"]),
])


def _fresh(feed: str, date_col: str | None) -> str:
    latest = f"max({_date(date_col)})" if date_col else "CAST(NULL AS DATE)"
    return (f"SELECT '{feed}' AS feed, COUNT(DISTINCT source_file) AS files, COUNT(*) AS total_rows, "
            f"min(file_time) AS first_file_time, max(file_time) AS last_file_time, "
            f"{latest} AS latest_business_date FROM raw_{feed}")


FEED_FRESHNESS_SQL = " UNION ALL ".join([
    _fresh("customers", None), _fresh("products", None), _fresh("orders", "order_date"),
    _fresh("payments", None), _fresh("inventory", "last_updated")])

LATE_ARRIVING_ORDERS_SQL = f"""
SELECT source_file, max({_utc_date('file_time')}) AS file_date, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE {_utc_date('file_time')} - {_date('order_date')} > 7) AS late_rows,
       CAST(max({_utc_date('file_time')} - {_date('order_date')}) AS INTEGER) AS max_delay_days
FROM raw_orders GROUP BY source_file
"""

CUSTOMERS_AS_OF_SQL = f"""
SELECT customer_id, customer_name, email, city, state, gender, effective_start_date FROM {_D}
WHERE effective_start_date <= DATE '2026-03-31'
  AND (effective_end_date IS NULL OR DATE '2026-03-31' < effective_end_date)
"""

CUSTOMER_CITY_MOVES_SQL = f"""
SELECT customer_id, from_city, from_state, city AS to_city, state AS to_state,
       effective_start_date AS move_date FROM (
  SELECT *, lag(city) OVER w AS from_city, lag(state) OVER w AS from_state,
         lag(effective_start_date) OVER w AS prev_start FROM {_D}
  WINDOW w AS (PARTITION BY customer_id ORDER BY effective_start_date, processed_timestamp))
WHERE prev_start IS NOT NULL
  AND (from_city IS DISTINCT FROM city OR from_state IS DISTINCT FROM state)
"""

REVENUE_BY_STATE_AT_ORDER_TIME_SQL = f"""
SELECT d.state, {_rev('f.total_amount')} AS revenue
FROM {_F} f JOIN {_D} d ON f.customer_id = d.customer_id
  AND d.effective_start_date <= f.order_date
  AND (d.effective_end_date IS NULL OR f.order_date < d.effective_end_date)
WHERE f.order_date IS NOT NULL GROUP BY d.state
"""

DUPLICATE_CUSTOMER_EMAILS_SQL = f"""
SELECT lower({_t('email')}) AS email_key, COUNT(DISTINCT customer_id) AS customer_count,
       list_sort(list(DISTINCT customer_id)) AS customer_ids
FROM ({CLEAN_CUSTOMERS_SQL}) GROUP BY 1 HAVING COUNT(DISTINCT customer_id) >= 2
"""


def _recon_row(entity: str, raw: str, clean: str, reject: str, target: str) -> str:
    src = f"(SELECT COUNT(*) FROM {raw})"
    valid = f"(SELECT COUNT(*) FROM ({clean}))"
    rej = f"(SELECT COUNT(*) FROM ({reject}))"
    tgt = f"(SELECT COUNT(*) FROM ({target}))"
    status = {"customers": "'PASS'", "payments": "'REFERENCE_ONLY'"}.get(
        entity, f"CASE WHEN {valid} = {tgt} THEN 'PASS' ELSE 'FAIL' END")
    return (f"SELECT '{entity}' AS entity_name, {src} AS source_count, {valid} AS valid_count, "
            f"{rej} AS reject_count, {tgt} AS target_count, {status} AS reconciliation_status, "
            f"CAST({_clock('raw_customers', 'raw_products', 'raw_orders', 'raw_payments', 'raw_inventory')}"
            f" AS TIMESTAMPTZ) AS reconciliation_timestamp")


RECONCILE_COUNTS_SQL = " UNION ALL ".join([
    _recon_row("customers", "raw_customers", CLEAN_CUSTOMERS_SQL, REJECT_CUSTOMERS_SQL,
               CUSTOMER_DIMENSION_LOAD_SQL),
    _recon_row("products", "raw_products", CLEAN_PRODUCTS_SQL, REJECT_PRODUCTS_SQL,
               PRODUCT_DIMENSION_LOAD_SQL),
    _recon_row("orders", "raw_orders", CLEAN_ORDERS_SQL, REJECT_ORDERS_SQL, FACT_ORDERS_BUILD_SQL),
    _recon_row("payments", "raw_payments", CLEAN_PAYMENTS_SQL, REJECT_PAYMENTS_SQL,
               FACT_ORDERS_BUILD_SQL),
    _recon_row("inventory", "raw_inventory", CLEAN_INVENTORY_SQL, REJECT_INVENTORY_SQL,
               FACT_INVENTORY_BUILD_SQL),
])

_RULES = {("products", "price"): _num, ("orders", "quantity"): _int,
          ("orders", "order_date"): _date, ("inventory", "stock_quantity"): _int,
          ("inventory", "reorder_level"): _int, ("inventory", "last_updated"): _date}

_FEED_COLUMNS = {
    "customers": ["customer_id", "customer_name", "email", "city", "state", "gender"],
    "products": ["product_id", "product_name", "category", "brand", "price"],
    "orders": ["order_id", "customer_id", "product_id", "quantity", "order_date"],
    "payments": ["payment_id", "order_id", "payment_status", "payment_mode"],
    "inventory": ["inventory_id", "product_id", "warehouse_id", "stock_quantity",
                  "reorder_level", "last_updated"],
}


def _profile(feed: str, col: str) -> str:
    rule = _RULES.get((feed, col))
    invalid = (f"COUNT(*) FILTER (WHERE {col} IS NOT NULL AND {rule(col)} IS NULL)" if rule
               else "CAST(NULL AS BIGINT)")
    return (f"SELECT '{feed}' AS feed, '{col}' AS column_name, COUNT(*) AS total_rows, "
            f"COUNT(*) FILTER (WHERE {col} IS NULL) AS null_count, "
            f"COUNT(DISTINCT {col}) AS distinct_count, {invalid} AS invalid_count FROM raw_{feed}")


FEED_QUALITY_PROFILE_SQL = " UNION ALL ".join(
    _profile(f, c) for f, cols in _FEED_COLUMNS.items() for c in cols)

CO_PURCHASED_PRODUCTS_SQL = f"""
WITH b AS (SELECT DISTINCT customer_id, order_date, product_id FROM {_O}
           WHERE order_date IS NOT NULL)
SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS baskets
FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.order_date = y.order_date
  AND x.product_id < y.product_id
GROUP BY 1, 2 ORDER BY baskets DESC, product_a, product_b LIMIT 100
"""

PAYMENT_RECOVERY_RATE_SQL = f"""
WITH p AS (
  SELECT order_id,
         arg_min({_norm('payment_status')}, (file_time, payment_id)) AS first_status,
         arg_min({_norm('payment_mode')}, (file_time, payment_id)) AS first_mode,
         COUNT(*) FILTER (WHERE {_norm('payment_status')} = 'PAID') AS paid
  FROM {_Y} GROUP BY order_id)
SELECT first_mode AS first_payment_mode, COUNT(*) AS failed_first_orders,
       COUNT(*) FILTER (WHERE paid > 0) AS recovered_orders,
       CAST(ROUND(CAST(COUNT(*) FILTER (WHERE paid > 0) AS DECIMAL(20, 0)) / COUNT(*), 4)
            AS DOUBLE) AS recovery_rate
FROM p WHERE first_status = 'FAILED' GROUP BY first_mode
"""

REPEAT_PURCHASE_INTERVAL_SQL = f"""
WITH d AS (SELECT DISTINCT customer_id, order_date FROM {_O} WHERE order_date IS NOT NULL),
g AS (SELECT customer_id, min(order_date) OVER (PARTITION BY customer_id) AS f,
             order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date)
               AS gap FROM d)
SELECT CAST(date_trunc('month', f) AS DATE) AS cohort_month,
       COUNT(DISTINCT customer_id) AS repeat_customers, COUNT(*) AS intervals,
       quantile_cont(gap, 0.5) AS median_days, ROUND(AVG(gap), 2) AS mean_days
FROM g WHERE gap IS NOT NULL GROUP BY 1
"""

INVENTORY_TURNOVER_SQL = f"""
WITH inv AS (
  SELECT inventory_id, product_id, warehouse_id, source_file, file_time,
         {_int('stock_quantity')} AS s, {_int('reorder_level')} AS r FROM {_INV_PER_FILE}),
ok AS (SELECT * FROM inv WHERE inventory_id IS NOT NULL AND product_id IS NOT NULL
       AND warehouse_id IS NOT NULL AND s >= 0 AND r >= 0),
snap AS (SELECT product_id, file_time, source_file, SUM(s) AS on_hand FROM ok
         GROUP BY product_id, file_time, source_file),
avg_hand AS (SELECT product_id, CAST(date_trunc('month', {_utc_date('file_time')}) AS DATE) AS month,
                    AVG(on_hand) AS a FROM snap GROUP BY 1, 2),
sold AS (SELECT product_id, CAST(date_trunc('month', order_date) AS DATE) AS month,
                SUM(quantity) AS u FROM {_O} WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT h.product_id, h.month, CAST(COALESCE(s.u, 0) AS BIGINT) AS units_sold,
       ROUND(h.a, 2) AS average_on_hand,
       CASE WHEN h.a > 0 THEN ROUND(COALESCE(s.u, 0) / h.a, 4) END AS turnover
FROM avg_hand h LEFT JOIN sold s ON h.product_id = s.product_id AND h.month = s.month
"""


_STOCK = f"""
f AS (SELECT source_file, {_utc_date('file_time')} AS day,
             row_number() OVER (ORDER BY file_time, source_file) AS n
      FROM (SELECT DISTINCT source_file, file_time FROM raw_inventory)),
k AS (SELECT i.inventory_id, i.product_id, f.n, {_int('i.stock_quantity')} AS s FROM {_INV_PER_FILE} i
      JOIN f USING (source_file) WHERE inventory_id IS NOT NULL AND product_id IS NOT NULL
      AND warehouse_id IS NOT NULL AND s >= 0 AND {_int('i.reorder_level')} >= 0),
o AS (SELECT order_id, product_id, order_date, quantity FROM ({CLEAN_ORDERS_SQL})
      WHERE order_date IS NOT NULL)"""

WAREHOUSE_FILL_RATE_SQL = f"""
WITH {_STOCK},
m AS (SELECT order_id, product_id, quantity, max(n) AS n FROM o JOIN f ON day < order_date GROUP BY ALL),
r AS (SELECT quantity, EXISTS (SELECT 1 FROM k WHERE k.n = m.n AND k.product_id = m.product_id AND s > 0)
             AS stocked FROM m)
SELECT coalesce(sum(quantity), 0) AS ordered_units,
       coalesce(sum(quantity) FILTER (WHERE stocked), 0) AS in_stock_units,
       round(in_stock_units / nullif(ordered_units, 0), 4) AS fill_rate FROM r
"""

STOCK_RECONCILIATION_SQL = f"""
WITH {_STOCK},
s AS (SELECT b.n, b.product_id, sum(a.s) AS opening_stock, sum(b.s) AS closing_stock
      FROM k b JOIN k a ON a.inventory_id = b.inventory_id AND a.product_id = b.product_id AND a.n = b.n - 1
      GROUP BY b.n, b.product_id),
u AS (SELECT b.n, o.product_id, sum(quantity) AS units FROM o
      JOIN f a ON a.day <= o.order_date JOIN f b ON b.n = a.n + 1 AND o.order_date < b.day GROUP BY ALL)
SELECT f.source_file, s.product_id, opening_stock, closing_stock, coalesce(units, 0) AS units_sold,
       closing_stock - opening_stock + coalesce(units, 0) AS unexplained_change
FROM s JOIN f USING (n) LEFT JOIN u ON u.n = s.n AND u.product_id = s.product_id
"""

PRICE_VOLUME_EFFECT_SQL = f"""
WITH h AS (SELECT * FROM ({PRODUCT_PRICE_HISTORY_SQL}) WHERE isfinite(price)),
o AS (SELECT row_number() OVER () AS n, * FROM ({CLEAN_ORDERS_SQL}) WHERE order_date IS NOT NULL),
p AS (SELECT o.n, o.product_id, year(order_date) * 12 + month(order_date) - 1 AS m, quantity,
             coalesce(arg_max(price, export_date) FILTER (WHERE export_date <= order_date),
                      arg_min(price, export_date)) AS price
      FROM o JOIN h USING (product_id) GROUP BY ALL),
r AS (SELECT product_id, m, sum(quantity) AS q, sum(quantity * CAST(price AS DECIMAL(24,12))) AS r
      FROM p GROUP BY ALL),
b AS (SELECT product_id, m + 1 AS m, q AS q0, r AS r0 FROM r),
e AS (SELECT product_id, m, coalesce(r, 0) - coalesce(r0, 0) AS change,
             CASE WHEN q > 0 AND q0 > 0 THEN r - q * r0 / q0 ELSE 0 END AS effect
      FROM r FULL JOIN b USING (product_id, m)
      WHERE m IN (SELECT m FROM r) AND m IN (SELECT m FROM b))
SELECT m // 12 AS year, m % 12 + 1 AS month, category, round(round(sum(change), 8), 2)::DOUBLE AS revenue_change,
       round(round(sum(effect), 8), 2)::DOUBLE AS price_effect,
       round(round(sum(change - effect), 8), 2)::DOUBLE AS volume_effect
FROM e LEFT JOIN ({PRODUCT_DIMENSION_LOAD_SQL}) USING (product_id) GROUP BY ALL
"""

CUSTOMER_ERASURE_SQL = f"""
WITH i AS (SELECT DISTINCT customer_id FROM raw_customers WHERE customer_id IS NOT NULL AND customer_id NOT IN (
             SELECT customer_id FROM raw_customers WHERE customer_id IS NOT NULL
             AND file_time = (SELECT max(file_time) FROM raw_customers))),
a AS (SELECT DISTINCT customer_id, email FROM raw_customers WHERE email IS NOT NULL),
r AS (SELECT customer_id, email FROM ({REJECT_CUSTOMERS_SQL})),
u AS (SELECT a.customer_id FROM a JOIN r ON r.customer_id IS NULL AND r.email = a.email
      UNION ALL SELECT customer_id FROM r WHERE customer_id IS NOT NULL)
SELECT customer_id, coalesce(d.n, 0) AS dimension_rows, coalesce(f.n, 0) AS fact_rows, coalesce(x.n, 0) AS reject_rows
FROM i LEFT JOIN (SELECT customer_id, COUNT(*) AS n FROM ({CUSTOMER_DIMENSION_LOAD_SQL}) GROUP BY ALL) d USING (customer_id)
LEFT JOIN (SELECT customer_id, COUNT(*) AS n FROM ({FACT_ORDERS_BUILD_SQL}) GROUP BY ALL) f USING (customer_id)
LEFT JOIN (SELECT customer_id, COUNT(*) AS n FROM u GROUP BY ALL) x USING (customer_id)
"""


def monthly_fact_at(moment: str) -> str:
    """Order rows and revenue per month in the order fact of the files that
    came before ``moment``, a timestamp expression."""
    fact = FACT_ORDERS_BUILD_SQL
    for feed in ("customers", "products", "orders", "payments"):
        fact = fact.replace(f"raw_{feed}", f"(SELECT * FROM raw_{feed} WHERE file_time < {moment})")
    return (f"SELECT year, month, COUNT(*) AS order_rows, {_rev('total_amount')} AS revenue "
            f"FROM ({fact}) WHERE year IS NOT NULL GROUP BY year, month")
