"""DuckDB SQL stating what the jobs return, used to test them.

Each statement runs over views named after the stored tables (customers,
products, shop_orders, order_items, order_returns).  Money stays exact
DECIMAL; ratios that are rounded to cents are rounded in exact integer
arithmetic, because DuckDB divides decimals as doubles.
"""

from __future__ import annotations

from shoplens.sources.tables import SCHEMAS

NET = "(i.quantity * i.unit_price * (1 - i.discount))"
COST = "(i.quantity * p.cost_price)"
GAIN = f"({NET} - {COST})"


def r2div(a: str, b: str, scale: int = 1) -> str:
    """SQL for round_half_away(a / b * scale, 2) in exact integer arithmetic; null when b is 0."""
    big_a = f"CAST(CAST({a} AS DECIMAL(38,4)) * 10000 AS HUGEINT)"
    big_b = f"CAST(CAST({b} AS DECIMAL(38,4)) * 10000 AS HUGEINT)"
    cents = f"((2 * abs({big_a}) * {100 * scale} + abs({big_b})) // (2 * abs({big_b})))"
    signed = f"(CASE WHEN (({a}) < 0) <> (({b}) < 0) THEN -{cents} ELSE {cents} END)"
    return (f"(CASE WHEN ({b}) = 0 THEN NULL ELSE "
            f"CAST(CAST({signed} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END)")


def m2(x: str) -> str:
    return f"CAST(round({x}, 2) AS DECIMAL(38,2))"


def title(x: str) -> str:
    """Strip white space, upper-case letters after a non-letter or at the start, lower-case the rest."""
    s = f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
    return (f"(CASE WHEN {x} IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length({s}) + 1), "
            f"lambda k: CASE WHEN k = 1 OR NOT regexp_matches(substr({s}, k - 1, 1), '\\p{{L}}') "
            f"THEN upper(substr({s}, k, 1)) ELSE lower(substr({s}, k, 1)) END), '') END)")


SALES_FACT = f"""
SELECT o.order_id, o.order_date, o.ship_date, o.ship_mode, o.region,
  CAST(year(o.order_date) AS INT) AS order_year, CAST(month(o.order_date) AS INT) AS order_month,
  monthname(o.order_date) AS month_name, CAST(quarter(o.order_date) AS INT) AS order_quarter,
  CAST(date_diff('day', o.order_date, o.ship_date) AS INT) AS shipping_days,
  c.customer_id, c.customer_name, c.gender, c.age, c.city, c.state, c.segment,
  p.product_id, p.product_name, p.category, p.sub_category, p.brand, p.cost_price,
  i.quantity, i.unit_price AS selling_price, i.discount,
  {m2("i.unit_price * (1 - i.discount)")} AS net_price,
  {m2(NET)} AS revenue, {m2(COST)} AS total_cost, {m2(GAIN)} AS profit,
  {r2div("i.unit_price * (1 - i.discount) - p.cost_price", "p.cost_price", 100)} AS profit_margin_pct,
  CASE WHEN r.order_id IS NOT NULL THEN 'Returned' ELSE 'Completed' END AS order_status
FROM shop_orders o
JOIN customers c ON o.customer_id = c.customer_id
JOIN order_items i ON i.order_id = o.order_id
JOIN products p ON p.product_id = i.product_id
LEFT JOIN order_returns r ON r.order_id = o.order_id
"""

SALES_FACT_COMPACT = f"""
SELECT o.order_id, o.order_date, o.ship_mode, o.region, c.customer_name, c.segment, c.city,
  p.product_name, p.category, p.brand, i.quantity, {m2(NET)} AS revenue, {m2(GAIN)} AS profit
FROM shop_orders o
JOIN customers c ON o.customer_id = c.customer_id
JOIN order_items i ON i.order_id = o.order_id
JOIN products p ON p.product_id = i.product_id
LEFT JOIN order_returns r ON r.order_id = o.order_id
"""

CUSTOMER_LINES = """
FROM customers c
JOIN shop_orders o ON o.customer_id = c.customer_id
JOIN order_items i ON i.order_id = o.order_id
"""

CUSTOMER_CLV = f"""
SELECT c.customer_id, c.customer_name, c.segment, c.city, c.state, c.gender, c.age,
  count(DISTINCT o.order_id) AS total_orders, {m2(f"sum({NET})")} AS total_revenue,
  {r2div(f"sum({NET})", f"count({NET})")} AS avg_order_value,
  min(o.order_date) AS first_order_date, max(o.order_date) AS last_order_date,
  CAST(date_diff('day', min(o.order_date), max(o.order_date)) AS INT) AS customer_lifespan_days,
  {r2div(f"sum({NET})", "count(DISTINCT o.order_id)")} AS clv_estimate
{CUSTOMER_LINES}
GROUP BY c.customer_id, c.customer_name, c.segment, c.city, c.state, c.gender, c.age
"""

RFM_BASE = f"""
SELECT c.customer_id, c.customer_name, c.segment,
  CAST(date_diff('day', max(o.order_date), DATE '2024-12-31') AS INT) AS recency_days,
  count(DISTINCT o.order_id) AS frequency, {m2(f"sum({NET})")} AS monetary
{CUSTOMER_LINES}
GROUP BY c.customer_id, c.customer_name, c.segment
"""

RFM_BASE_GROSS = f"""
SELECT c.customer_id,
  CAST(date_diff('day', max(o.order_date), DATE '2024-12-31') AS INT) AS recency_days,
  count(DISTINCT o.order_id) AS frequency,
  CAST(sum(i.quantity * i.unit_price) AS DECIMAL(38,2)) AS monetary
{CUSTOMER_LINES}
GROUP BY c.customer_id
"""

CUSTOMER_LIFETIME_REVENUE = f"""
SELECT c.customer_name, count(DISTINCT o.order_id) AS total_orders, {m2(f"sum({NET})")} AS clv_estimate
{CUSTOMER_LINES}
GROUP BY c.customer_id, c.customer_name
"""

TOP_CUSTOMERS = f"""
SELECT customer_name, segment, city, total_orders, total_revenue FROM (
  SELECT c.customer_id, c.customer_name, c.segment, c.city, count(DISTINCT o.order_id) AS total_orders,
    {m2(f"sum({NET})")} AS total_revenue
  {CUSTOMER_LINES}
  GROUP BY c.customer_id, c.customer_name, c.segment, c.city)
ORDER BY total_revenue DESC NULLS LAST, customer_id
LIMIT 10
"""

MONTHLY_SALES = f"""
SELECT CAST(year(o.order_date) AS INT) AS year, CAST(month(o.order_date) AS INT) AS month,
  monthname(o.order_date) AS month_name, count(DISTINCT o.order_id) AS total_orders,
  sum(i.quantity) AS total_units_sold, {m2(f"sum({NET})")} AS total_revenue,
  {m2(f"sum({GAIN})")} AS total_profit
FROM shop_orders o
JOIN order_items i ON i.order_id = o.order_id
JOIN products p ON p.product_id = i.product_id
GROUP BY 1, 2, 3
"""

PRODUCT_PERFORMANCE = f"""
SELECT p.product_id, p.product_name, p.category, p.sub_category, p.brand,
  sum(i.quantity) AS total_units_sold, {m2(f"sum({NET})")} AS total_revenue,
  {m2(f"sum({GAIN})")} AS total_profit,
  {r2div(f"sum({GAIN})", f"sum({NET})", 100)} AS profit_margin_pct
FROM products p
JOIN order_items i ON i.product_id = p.product_id
GROUP BY p.product_id, p.product_name, p.category, p.sub_category, p.brand
"""

REGIONAL_PERFORMANCE = f"""
SELECT o.region, c.state, count(DISTINCT o.order_id) AS total_orders,
  {m2(f"sum({NET})")} AS total_revenue, {m2(f"sum({GAIN})")} AS total_profit
FROM shop_orders o
JOIN customers c ON o.customer_id = c.customer_id
JOIN order_items i ON i.order_id = o.order_id
JOIN products p ON p.product_id = i.product_id
GROUP BY o.region, c.state
"""

CATEGORY_SHARE = f"""
SELECT p.category, count(DISTINCT o.order_id) AS total_orders, sum(i.quantity) AS total_units,
  {m2(f"sum({NET})")} AS total_revenue, {m2(f"sum({GAIN})")} AS total_profit,
  {r2div(f"sum({NET})", "(SELECT sum(quantity * unit_price * (1 - discount)) FROM order_items)", 100)}
    AS revenue_share_pct
FROM products p
JOIN order_items i ON i.product_id = p.product_id
JOIN shop_orders o ON o.order_id = i.order_id
GROUP BY p.category
"""

# The cleaned fact: dedup, validity filter, fills, cap, standardised labels, features.
CLEAN_FACT_CTE = f"""
WITH fact AS ({SALES_FACT}),
dedup AS (SELECT DISTINCT * FROM fact),
kept AS (SELECT * FROM dedup WHERE revenue >= 0 AND quantity > 0),
stats AS (SELECT median(CAST(shipping_days AS DOUBLE)) AS med,
                 quantile_cont(CAST(profit_margin_pct AS DOUBLE), 0.99) AS cap FROM kept),
clean AS (
  SELECT order_id, order_date, ship_date, {title("ship_mode")} AS ship_mode, {title("region")} AS region,
    order_year, order_month, month_name, order_quarter,
    coalesce(CAST(shipping_days AS DOUBLE), stats.med) AS shipping_days,
    customer_id, customer_name, {title("gender")} AS gender, age, city, state,
    {title("segment")} AS segment, product_id, product_name, {title("category")} AS category,
    {title("sub_category")} AS sub_category, brand, cost_price, quantity, selling_price,
    CAST(coalesce(discount, 0) AS DECIMAL(4,2)) AS discount, net_price, revenue, total_cost, profit,
    CASE WHEN CAST(profit_margin_pct AS DOUBLE) > stats.cap THEN stats.cap
         ELSE CAST(profit_margin_pct AS DOUBLE) END AS profit_margin_pct,
    {title("order_status")} AS order_status,
    CAST(round_even(CAST(coalesce(discount, 0) AS DECIMAL(10,2)) * 100, 1) AS DOUBLE) AS discount_pct,
    CASE WHEN age > 0 AND age <= 25 THEN '18-25' WHEN age > 25 AND age <= 35 THEN '26-35'
         WHEN age > 35 AND age <= 45 THEN '36-45' WHEN age > 45 AND age <= 60 THEN '46-60'
         WHEN age > 60 AND age <= 100 THEN '60+' END AS age_group,
    CASE WHEN {title("order_status")} = 'Returned' THEN 1 ELSE 0 END AS is_returned,
    strftime(order_date, '%Y-%m') AS month_year
  FROM kept, stats)
"""

CLEAN_SALES_FACT = CLEAN_FACT_CTE + "SELECT * FROM clean"

CLEANING_STATISTICS = f"""
WITH fact AS ({SALES_FACT}),
dedup AS (SELECT DISTINCT * FROM fact),
kept AS (SELECT * FROM dedup WHERE revenue >= 0 AND quantity > 0)
SELECT (SELECT count(*) FROM fact) AS rows_in, (SELECT count(*) FROM dedup) AS rows_after_dedup,
  (SELECT count(*) FROM kept) AS rows_kept,
  (SELECT median(CAST(shipping_days AS DOUBLE)) FROM kept) AS shipping_days_median,
  (SELECT quantile_cont(CAST(profit_margin_pct AS DOUBLE), 0.99) FROM kept) AS margin_cap
"""

STANDARDIZED_LABELS = " UNION ALL ".join(
    f"SELECT '{table}.{column}' AS column_name, {column} AS raw_value, {title(column)} AS clean_value, "
    f"count(*) AS rows FROM {table} GROUP BY {column}"
    for table, column in [("customers", "gender"), ("customers", "segment"), ("shop_orders", "region"),
                          ("shop_orders", "ship_mode"), ("products", "category"),
                          ("products", "sub_category")])

# Quartile bin from the rank formula: q(r) = max(1, ceil(4 (r - 1) / (n - 1))), 1 when n = 1.
def quartile(rank: str, n: str) -> str:
    return (f"(CASE WHEN {n} = 1 THEN 1 ELSE greatest(1, CAST(ceil(4.0 * ({rank} - 1) / ({n} - 1)) AS INT)) END)")


CUSTOMER_CLV_TIERS = f"""
WITH clv AS ({CUSTOMER_CLV}),
filled AS (SELECT * REPLACE (CAST(coalesce(clv_estimate, 0) AS DECIMAL(38,2)) AS clv_estimate,
                              CAST(coalesce(customer_lifespan_days, 0) AS INT) AS customer_lifespan_days)
           FROM clv),
ranked AS (SELECT *, rank() OVER (ORDER BY clv_estimate) AS r, count(*) OVER () AS n FROM filled)
SELECT * EXCLUDE (r, n),
  CASE {quartile("r", "n")} WHEN 1 THEN 'Bronze' WHEN 2 THEN 'Silver' WHEN 3 THEN 'Gold' ELSE 'Platinum' END
    AS clv_tier
FROM ranked
"""

RFM_SEGMENTATION = f"""
WITH base AS ({RFM_BASE}),
ranked AS (
  SELECT *,
    rank() OVER (ORDER BY recency_days) AS rr, count(recency_days) OVER () AS nr,
    rank() OVER (ORDER BY monetary) AS rm, count(monetary) OVER () AS nm,
    row_number() OVER (ORDER BY frequency, monetary DESC NULLS LAST, customer_id) AS pf,
    count(*) OVER () AS nf
  FROM base),
scored AS (
  SELECT customer_id, customer_name, segment, recency_days, frequency, monetary,
    CASE WHEN recency_days IS NULL THEN NULL ELSE 5 - {quartile("rr", "nr")} END AS R_score,
    {quartile("pf", "nf")} AS F_score,
    CASE WHEN monetary IS NULL THEN NULL ELSE {quartile("rm", "nm")} END AS M_score
  FROM ranked)
SELECT *, R_score + F_score + M_score AS RFM_score,
  CASE WHEN R_score + F_score + M_score IS NULL THEN NULL
       WHEN R_score + F_score + M_score >= 10 THEN 'Champions'
       WHEN R_score + F_score + M_score >= 8 THEN 'Loyal Customers'
       WHEN R_score + F_score + M_score >= 6 THEN 'Potential Loyalists'
       WHEN R_score + F_score + M_score >= 4 THEN 'At Risk' ELSE 'Lost Customers' END AS rfm_segment
FROM scored
"""

KPI_BY_YEAR = CLEAN_FACT_CTE + """
SELECT order_year, sum(revenue) AS total_revenue, sum(profit) AS total_profit,
  count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS total_customers,
  sum(quantity) AS total_units_sold,
  CASE WHEN coalesce(count(DISTINCT order_id), 0) = 0 THEN 0
       ELSE coalesce(CAST(sum(revenue) AS DOUBLE), 0) / count(DISTINCT order_id) END AS avg_order_value,
  CASE WHEN coalesce(sum(revenue), 0) = 0 THEN 0
       ELSE coalesce(CAST(sum(profit) AS DOUBLE), 0) / CAST(sum(revenue) AS DOUBLE) * 100 END AS avg_profit_margin_pct,
  CASE WHEN count(DISTINCT order_id) = 0 THEN 0
       ELSE CAST(count(*) FILTER (WHERE is_returned = 1) AS DOUBLE) / count(DISTINCT order_id) * 100 END
    AS return_rate_pct
FROM clean GROUP BY order_year
"""


def _revenue_by(column: str) -> str:
    return CLEAN_FACT_CTE + f"SELECT {column}, sum(revenue) AS revenue FROM clean GROUP BY {column}"


REVENUE_BY_REGION = _revenue_by("region")
REVENUE_BY_SHIP_MODE = _revenue_by("ship_mode")
REVENUE_BY_AGE_GROUP = _revenue_by("age_group")

SUBCATEGORY_VOLUME = CLEAN_FACT_CTE + "SELECT sub_category, sum(quantity) AS units FROM clean GROUP BY sub_category"

CUSTOMERS_BY_GENDER = CLEAN_FACT_CTE + (
    "SELECT gender, count(DISTINCT customer_id) AS customers FROM clean GROUP BY gender")

REVENUE_TO_DATE_DAILY = CLEAN_FACT_CTE + """,
days AS (SELECT CAST(d AS DATE) AS Date FROM range(DATE '2022-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d)),
daily AS (SELECT order_date AS Date, sum(revenue) AS revenue FROM clean GROUP BY order_date),
grid AS (SELECT days.Date, daily.revenue FROM days LEFT JOIN daily ON days.Date = daily.Date)
SELECT Date, revenue,
  sum(revenue) OVER (PARTITION BY date_trunc('month', Date) ORDER BY Date) AS revenue_mtd,
  sum(revenue) OVER (PARTITION BY date_trunc('quarter', Date) ORDER BY Date) AS revenue_qtd,
  sum(revenue) OVER (PARTITION BY date_trunc('year', Date) ORDER BY Date) AS revenue_ytd
FROM grid
"""

def _ratio(num: str, den: str, scale: str = "") -> str:
    """Report ratio: 0 when the denominator is 0 or null, a null numerator counting as 0."""
    return (f"(CASE WHEN coalesce(CAST({den} AS DOUBLE), 0) = 0 THEN 0 "
            f"ELSE coalesce(CAST({num} AS DOUBLE), 0) / CAST({den} AS DOUBLE){scale} END)")


def _growth(cur: str, prior: str) -> str:
    """(current - prior) / prior x 100, null read as 0, 0 when prior is 0."""
    c = f"coalesce(CAST({cur} AS DOUBLE), 0)"
    p = f"coalesce(CAST({prior} AS DOUBLE), 0)"
    return f"(CASE WHEN {p} = 0 THEN 0 ELSE ({c} - {p}) / {p} * 100 END)"


CALENDAR = "(SELECT CAST(d AS DATE) AS Date FROM range(DATE '2022-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d))"
IN_CALENDAR = "order_date BETWEEN DATE '2022-01-01' AND DATE '2024-12-31'"

SALES_KPIS = CLEAN_FACT_CTE + f"""
SELECT sum(revenue) AS total_revenue, sum(profit) AS total_profit,
  {_growth("sum(revenue)", "(SELECT sum(revenue) FROM clean WHERE order_date BETWEEN DATE '2022-01-01' AND DATE '2023-12-31')")}
    AS yoy_revenue_growth_pct,
  count(DISTINCT order_id) AS total_orders,
  {_ratio("sum(revenue)", "count(DISTINCT order_id)")} AS avg_order_value,
  {_ratio("count(*) FILTER (WHERE is_returned = 1)", "count(DISTINCT order_id)", " * 100")} AS return_rate_pct
FROM clean
"""

SALES_KPIS_SLICED = CLEAN_FACT_CTE + f""",
sliced AS (SELECT * FROM clean WHERE order_year IN (2024) AND region IN ('North', 'South'))
SELECT sum(revenue) AS total_revenue, sum(profit) AS total_profit,
  {_growth("sum(revenue)", "(SELECT sum(revenue) FROM clean WHERE region IN ('North', 'South') AND year(order_date) IN (2023) AND " + IN_CALENDAR + ")")}
    AS yoy_revenue_growth_pct,
  count(DISTINCT order_id) AS total_orders,
  {_ratio("sum(revenue)", "count(DISTINCT order_id)")} AS avg_order_value,
  {_ratio("count(*) FILTER (WHERE is_returned = 1)", "count(DISTINCT order_id)", " * 100")} AS return_rate_pct
FROM sliced
"""


def _revenue_share(column: str) -> str:
    return CLEAN_FACT_CTE + f"""
SELECT {column}, sum(revenue) AS revenue,
  {_ratio("sum(revenue)", "(SELECT sum(revenue) FROM clean)", " * 100")} AS share_pct
FROM clean GROUP BY {column}
"""


REVENUE_BY_SEGMENT = _revenue_share("segment")
REVENUE_BY_CATEGORY = _revenue_share("category")

TOP_PRODUCTS = CLEAN_FACT_CTE + """
SELECT product_name, sum(revenue) AS revenue, sum(profit) AS profit FROM clean GROUP BY product_name
ORDER BY revenue DESC NULLS LAST, product_name ASC NULLS LAST LIMIT 10
"""

CATEGORY_TREE = CLEAN_FACT_CTE + """
SELECT CASE grouping(category, sub_category) WHEN 0 THEN 'sub_category' WHEN 1 THEN 'category' ELSE 'total' END
    AS level, category, sub_category, sum(revenue) AS revenue
FROM clean GROUP BY ROLLUP (category, sub_category)
"""

PRODUCT_DETAIL = CLEAN_FACT_CTE + f"""
SELECT product_name, category, sum(quantity) AS units, sum(revenue) AS revenue, sum(profit) AS profit,
  {_ratio("sum(profit)", "sum(revenue)", " * 100")} AS margin_pct
FROM clean GROUP BY product_name, category
"""

MARGIN_BY_CATEGORY = CLEAN_FACT_CTE + f""",
g AS (SELECT category, sum(revenue) AS revenue, sum(profit) AS profit,
        {_ratio("sum(profit)", "sum(revenue)", " * 100")} AS margin_pct FROM clean GROUP BY category)
SELECT *, CAST(rank() OVER (ORDER BY margin_pct DESC) AS INT) AS margin_rank FROM g
"""

PROFIT_WATERFALL = CLEAN_FACT_CTE + """
SELECT category, 'revenue' AS step, sum(revenue) AS amount FROM clean GROUP BY category
UNION ALL SELECT category, 'cost', sum(total_cost) FROM clean GROUP BY category
UNION ALL SELECT category, 'profit', sum(profit) FROM clean GROUP BY category
"""

MONTHLY_REVENUE_MARGIN = CLEAN_FACT_CTE + f"""
SELECT month_year, sum(revenue) AS revenue, {_ratio("sum(profit)", "sum(revenue)", " * 100")} AS margin_pct
FROM clean GROUP BY month_year
"""

PROFIT_MATRIX = CLEAN_FACT_CTE + f"""
SELECT category,
  sum(profit) FILTER (WHERE year(order_date) = 2022) AS profit_2022,
  sum(profit) FILTER (WHERE year(order_date) = 2023) AS profit_2023,
  sum(profit) FILTER (WHERE year(order_date) = 2024) AS profit_2024
FROM clean WHERE {IN_CALENDAR} GROUP BY category
"""

CATEGORY_PROFIT_YOY = CLEAN_FACT_CTE + f""",
per AS (SELECT category, CAST(year(order_date) AS INT) AS year, sum(profit) AS profit
        FROM clean WHERE {IN_CALENDAR} GROUP BY ALL),
grid AS (SELECT DISTINCT per.category, y.year FROM per, (VALUES (2022), (2023), (2024)) y(year))
SELECT g.category, CAST(g.year AS INT) AS year, c.profit, p.profit AS profit_py,
  {_growth("c.profit", "p.profit")} AS yoy_profit_growth_pct
FROM grid g
LEFT JOIN per c ON c.category IS NOT DISTINCT FROM g.category AND c.year = g.year
LEFT JOIN per p ON p.category IS NOT DISTINCT FROM g.category AND p.year = g.year - 1
"""


def _yoy(keys: list[str]) -> str:
    key_exprs = {"year": "CAST(year(d) AS INT) AS year", "quarter": "CAST(quarter(d) AS INT) AS quarter",
                 "month": "CAST(month(d) AS INT) AS month"}
    grid = ", ".join(key_exprs[k] for k in keys)
    fact_keys = ", ".join(key_exprs[k].replace("(d)", "(order_date)") for k in keys)
    same = " AND ".join(f"g.{k} = c.{k}" for k in keys)
    prior = " AND ".join(f"(g.year - 1) = p.year" if k == "year" else f"g.{k} = p.{k}" for k in keys)
    cols = ", ".join(f"g.{k}" for k in keys)
    return CLEAN_FACT_CTE + f""",
per AS (SELECT {fact_keys}, sum(revenue) AS revenue, sum(profit) AS profit,
          count(DISTINCT order_id) AS orders FROM clean WHERE {IN_CALENDAR} GROUP BY ALL),
grid AS (SELECT DISTINCT {grid} FROM {CALENDAR.replace("AS Date", "AS d")})
SELECT {cols}, c.revenue, p.revenue AS revenue_py, {_growth("c.revenue", "p.revenue")} AS yoy_revenue_growth_pct,
  c.profit, p.profit AS profit_py, {_growth("c.profit", "p.profit")} AS yoy_profit_growth_pct,
  coalesce(c.orders, 0) AS orders, coalesce(p.orders, 0) AS orders_py,
  {_growth("c.orders", "p.orders")} AS yoy_orders_growth_pct
FROM grid g LEFT JOIN per c ON {same} LEFT JOIN per p ON {prior}
"""


YOY_MONTHLY = _yoy(["year", "month"])
YOY_QUARTERLY = _yoy(["year", "quarter"])
YEARLY_COMPARISON = _yoy(["year"])

RUNNING_TOTALS_MONTHLY = CLEAN_FACT_CTE + f""",
per AS (SELECT CAST(year(order_date) AS INT) AS year, CAST(month(order_date) AS INT) AS month,
          sum(revenue) AS revenue, sum(profit) AS profit FROM clean WHERE {IN_CALENDAR} GROUP BY ALL),
grid AS (SELECT DISTINCT CAST(year(Date) AS INT) AS year, CAST(month(Date) AS INT) AS month FROM {CALENDAR})
SELECT g.year, g.month, per.revenue,
  sum(per.revenue) OVER (PARTITION BY g.year ORDER BY g.month) AS revenue_ytd,
  sum(per.profit) OVER (PARTITION BY g.year ORDER BY g.month) AS profit_ytd
FROM grid g LEFT JOIN per ON per.year = g.year AND per.month = g.month
"""

REVENUE_TREND = CLEAN_FACT_CTE + f""",
per AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS m, sum(revenue) AS revenue
        FROM clean WHERE {IN_CALENDAR} GROUP BY ALL),
grid AS (SELECT DISTINCT CAST(date_trunc('month', Date) AS DATE) AS m FROM {CALENDAR})
SELECT g.m AS month_start, c.revenue, p.revenue AS revenue_py
FROM grid g LEFT JOIN per c ON c.m = g.m LEFT JOIN per p ON p.m = CAST(g.m - INTERVAL 1 YEAR AS DATE)
"""


def _top_names(column: str, n: int) -> str:
    return CLEAN_FACT_CTE + f""",
per AS (SELECT CAST(year(order_date) AS INT) AS year, {column}, sum(revenue) AS revenue
        FROM clean WHERE {IN_CALENDAR} GROUP BY ALL),
ranked AS (SELECT *, rank() OVER (PARTITION BY year ORDER BY revenue DESC NULLS LAST) AS r FROM per),
top AS (SELECT year, sum(revenue) AS top_revenue, count(*) AS names_included FROM ranked WHERE r <= {n} GROUP BY year)
SELECT y.year, top.top_revenue, coalesce(top.names_included, 0) AS names_included
FROM (VALUES (2022), (2023), (2024)) y(year) LEFT JOIN top ON top.year = y.year
"""


TOP_PRODUCTS_REVENUE_TIES = _top_names("product_name", 5)
TOP_CUSTOMER_REVENUE_TIES = _top_names("customer_name", 1)

PROFIT_KPIS = CLEAN_FACT_CTE + f"""
SELECT {_ratio("sum(profit)", "sum(revenue)", " * 100")} AS avg_profit_margin_pct,
  CAST(30 AS DOUBLE) AS target_pct,
  {_ratio("sum(profit)", "sum(revenue)", " * 100")} - 30 AS margin_gap_pct,
  {_growth("sum(profit)", "(SELECT sum(profit) FROM clean WHERE order_date BETWEEN DATE '2022-01-01' AND DATE '2023-12-31')")}
    AS yoy_profit_growth_pct,
  sum(total_cost) AS total_cost, sum(revenue) AS total_revenue
FROM clean
"""

KPI_BY_REGION_CATEGORY = KPI_BY_YEAR.replace(
    "SELECT order_year, sum(revenue)", "SELECT region, category, sum(revenue)").replace(
    "FROM clean GROUP BY order_year", "FROM clean GROUP BY region, category")

CLV_CARDS = f"""
WITH tiers AS ({CUSTOMER_CLV_TIERS})
SELECT avg(CAST(clv_estimate AS DOUBLE)) AS avg_clv, max(clv_estimate) AS top_customer_clv,
  count(*) FILTER (WHERE clv_tier = 'Platinum') AS clv_platinum_count
FROM tiers
"""

CLV_TIER_COUNTS = f"""
WITH tiers AS ({CUSTOMER_CLV_TIERS})
SELECT l.clv_tier, count(t.customer_id) AS customers
FROM (VALUES ('Bronze'), ('Silver'), ('Gold'), ('Platinum')) l(clv_tier)
LEFT JOIN tiers t ON t.clv_tier = l.clv_tier GROUP BY l.clv_tier
"""

RFM_SEGMENT_COUNTS = f"""
WITH rfm AS ({RFM_SEGMENTATION})
SELECT l.rfm_segment, count(r.customer_id) AS customers
FROM (VALUES ('Champions'), ('Loyal Customers'), ('Potential Loyalists'), ('At Risk'), ('Lost Customers'))
  l(rfm_segment)
LEFT JOIN rfm r ON r.rfm_segment = l.rfm_segment GROUP BY l.rfm_segment
"""

RFM_SEGMENT_CARDS = f"""
WITH rfm AS ({RFM_SEGMENTATION})
SELECT count(*) FILTER (WHERE rfm_segment = 'Champions') AS champions_count,
  count(*) FILTER (WHERE rfm_segment = 'At Risk') AS at_risk_count,
  count(*) FILTER (WHERE rfm_segment = 'Loyal Customers') AS loyal_customers_count
FROM rfm
"""

RFM_SCATTER = f"""
WITH rfm AS ({RFM_SEGMENTATION})
SELECT customer_id, frequency, monetary, recency_days, rfm_segment FROM rfm
"""

TOP_CUSTOMERS_BY_CLV = f"""
WITH tiers AS ({CUSTOMER_CLV_TIERS})
SELECT customer_id, customer_name, segment, clv_estimate, clv_tier FROM tiers
ORDER BY clv_estimate DESC NULLS LAST, customer_id LIMIT 10
"""

CUSTOMER_TABLE = f"""
WITH tiers AS ({CUSTOMER_CLV_TIERS}), rfm AS ({RFM_SEGMENTATION})
SELECT t.customer_id, t.customer_name, t.segment, t.total_orders, t.total_revenue, t.clv_tier,
  r.rfm_segment, t.city
FROM tiers t LEFT JOIN rfm r ON r.customer_id = t.customer_id
"""

STAR_MODEL_JOIN_CTE = CLEAN_FACT_CTE + f""",
tiers AS ({CUSTOMER_CLV_TIERS}),
rfm AS ({RFM_SEGMENTATION}),
calendar AS (SELECT Date, strftime(Date, '%b') AS MonthName, 'Q' || CAST(quarter(Date) AS VARCHAR) AS Quarter,
               strftime(Date, '%b %Y') AS MonthYear FROM {CALENDAR}),
star AS (
  SELECT clean.*, tiers.clv_tier, rfm.rfm_segment, calendar.MonthName, calendar.Quarter, calendar.MonthYear
  FROM clean
  LEFT JOIN tiers ON tiers.customer_id = clean.customer_id
  LEFT JOIN rfm ON rfm.customer_id = clean.customer_id
  LEFT JOIN calendar ON calendar.Date = clean.order_date)
"""

STAR_MODEL_JOIN = STAR_MODEL_JOIN_CTE + "SELECT * FROM star"

SLICED_FACT = STAR_MODEL_JOIN_CTE + """
SELECT * FROM star
WHERE order_year IN (2023, 2024) AND region IN ('North', 'West') AND clv_tier IN ('Gold', 'Platinum')
"""

CUSTOMER_DRILL_THROUGH = f"""
WITH customer_rows AS ({CUSTOMER_TABLE}),
sliced AS ({STAR_MODEL_JOIN_CTE} SELECT customer_id FROM star WHERE category IN ('Computing') AND order_year IN (2024))
SELECT * FROM customer_rows WHERE customer_id IN (SELECT customer_id FROM sliced)
"""

REJECTED_SALES_LINES = f"""
WITH fact AS ({SALES_FACT}),
g AS (SELECT *, count(*) AS _n FROM fact GROUP BY ALL)
SELECT * EXCLUDE (_n, _k), 'duplicate' AS reject_reason
FROM (SELECT *, unnest(range(_n - 1)) AS _k FROM g)
UNION ALL
SELECT * EXCLUDE (_n),
  CASE WHEN revenue IS NULL OR revenue < 0 THEN 'invalid_revenue' ELSE 'invalid_quantity' END AS reject_reason
FROM g WHERE revenue IS NULL OR revenue < 0 OR quantity IS NULL OR quantity <= 0
"""

RUN_SUMMARY = CLEAN_FACT_CTE + f""",
tiers AS ({CUSTOMER_CLV_TIERS})
SELECT min(order_date) AS first_order_date, max(order_date) AS last_order_date,
  count(DISTINCT order_id) AS total_orders, sum(revenue) AS total_revenue, sum(profit) AS total_profit,
  avg(profit_margin_pct) AS avg_profit_margin_pct, count(DISTINCT customer_id) AS total_customers,
  (SELECT max(clv_estimate) FROM tiers) AS top_customer_clv,
  avg(CAST(is_returned AS DOUBLE)) * 100 AS return_rate_pct,
  string_agg(DISTINCT category, ', ' ORDER BY category) AS categories
FROM clean
"""

CONFORM_BASE_TABLES = """
SELECT CAST(item_id AS BIGINT) AS item_id, order_id, product_id, CAST(quantity AS INT) AS quantity,
  CAST(unit_price AS DECIMAL(10,2)) AS unit_price, CAST(discount AS DECIMAL(4,2)) AS discount
FROM order_items
"""


def _load_row(table: str, columns: list[str]) -> str:
    nulls = " + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in columns)
    return (f"SELECT '{table}' AS table_name, count(*) AS rows, CAST({nulls} AS BIGINT) AS null_cells, "
            f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows FROM {table}")


LOAD_BASE_TABLES = " UNION ALL ".join(_load_row(name, schema.fieldNames()) for name, schema in SCHEMAS.items())

STREAMING_DAILY_SALES = f"""
SELECT o.order_date, count(DISTINCT o.order_id) AS total_orders, sum(i.quantity) AS total_units_sold,
  {m2(f"sum({NET})")} AS total_revenue, {m2(f"sum({GAIN})")} AS total_profit
FROM shop_orders o
JOIN order_items i ON i.order_id = o.order_id
JOIN products p ON p.product_id = i.product_id
GROUP BY o.order_date
"""

STREAMING_RFM_BASE = RFM_BASE

def _integrity_rows() -> str:
    """One SELECT per integrity check, written out rule by rule."""
    checks = []
    keys = {"customers": "customer_id", "products": "product_id", "shop_orders": "order_id",
            "order_items": "item_id", "order_returns": "return_id"}
    for table, key in keys.items():
        checks.append(f"SELECT '{table}' AS table_name, 'primary_key' AS rule, '{key}' AS column_name, "
                      f"count(*) - count(DISTINCT {key}) AS violations FROM {table}")
    for child, column, parent, key in [("shop_orders", "customer_id", "customers", "customer_id"),
                                       ("order_items", "order_id", "shop_orders", "order_id"),
                                       ("order_items", "product_id", "products", "product_id"),
                                       ("order_returns", "order_id", "shop_orders", "order_id")]:
        checks.append(f"SELECT '{child}', 'foreign_key', '{column}', count(*) FROM {child} c "
                      f"WHERE c.{column} IS NOT NULL AND c.{column} NOT IN "
                      f"(SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)")
    for table, column in [("customers", "customer_name"), ("products", "product_name")]:
        checks.append(f"SELECT '{table}', 'not_null', '{column}', count(*) FILTER (WHERE {column} IS NULL) "
                      f"FROM {table}")
    for table, column, allowed in [("customers", "gender", "'Male', 'Female', 'Other'"),
                                   ("customers", "segment", "'Consumer', 'Corporate', 'Home Office'"),
                                   ("shop_orders", "ship_mode",
                                    "'Standard Class', 'Second Class', 'First Class', 'Same Day'")]:
        checks.append(f"SELECT '{table}', 'enum', '{column}', "
                      f"count(*) FILTER (WHERE {column} IS NOT NULL AND {column} NOT IN ({allowed})) FROM {table}")
    lengths = [("customers", "customer_name", 100), ("customers", "email", 150), ("customers", "city", 100),
               ("customers", "state", 100), ("customers", "country", 100), ("products", "product_id", 20),
               ("products", "product_name", 200), ("products", "category", 100),
               ("products", "sub_category", 100), ("products", "brand", 100), ("shop_orders", "order_id", 20),
               ("shop_orders", "region", 50), ("order_items", "order_id", 20), ("order_items", "product_id", 20),
               ("order_returns", "order_id", 20), ("order_returns", "reason", 200)]
    for table, column, limit in lengths:
        checks.append(f"SELECT '{table}', 'length', '{column}', "
                      f"count(*) FILTER (WHERE length({column}) > {limit}) FROM {table}")
    return " UNION ALL ".join(checks)


INTEGRITY_AUDIT = _integrity_rows()


def _nulls(source: str, columns: list[str]) -> str:
    terms = " + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in columns)
    return f"(SELECT CAST({terms} AS BIGINT) FROM {source})"


CLEAN_COLUMNS = [
    "order_id", "order_date", "ship_date", "ship_mode", "region", "order_year", "order_month", "month_name",
    "order_quarter", "shipping_days", "customer_id", "customer_name", "gender", "age", "city", "state",
    "segment", "product_id", "product_name", "category", "sub_category", "brand", "cost_price", "quantity",
    "selling_price", "discount", "net_price", "revenue", "total_cost", "profit", "profit_margin_pct",
    "order_status", "discount_pct", "age_group", "is_returned", "month_year"]
TIER_COLUMNS = [
    "customer_id", "customer_name", "segment", "city", "state", "gender", "age", "total_orders",
    "total_revenue", "avg_order_value", "first_order_date", "last_order_date", "customer_lifespan_days",
    "clv_estimate", "clv_tier"]
RFM_COLUMNS = ["customer_id", "customer_name", "segment", "recency_days", "frequency", "monetary", "R_score",
               "F_score", "M_score", "RFM_score", "rfm_segment"]
PRODUCT_COLUMNS = ["product_id", "product_name", "category", "sub_category", "brand", "total_units_sold",
                   "total_revenue", "total_profit", "profit_margin_pct"]

CLEANING_AUDIT = CLEAN_FACT_CTE + f""",
clv AS ({CUSTOMER_CLV}), tiers AS ({CUSTOMER_CLV_TIERS}), base AS ({RFM_BASE}), rfm AS ({RFM_SEGMENTATION}),
pp AS ({PRODUCT_PERFORMANCE})
SELECT 'sales_fact' AS dataset, (SELECT count(*) FROM fact) AS rows_before, (SELECT count(*) FROM clean) AS rows_after,
  CAST({len(CLEAN_COLUMNS)} AS BIGINT) AS columns_after, {_nulls("clean", CLEAN_COLUMNS)} AS null_cells_after
UNION ALL SELECT 'customer_clv', (SELECT count(*) FROM clv), (SELECT count(*) FROM tiers),
  {len(TIER_COLUMNS)}, {_nulls("tiers", TIER_COLUMNS)}
UNION ALL SELECT 'rfm_segmentation', (SELECT count(*) FROM base), (SELECT count(*) FROM rfm),
  {len(RFM_COLUMNS)}, {_nulls("rfm", RFM_COLUMNS)}
UNION ALL SELECT 'product_performance', (SELECT count(*) FROM pp), (SELECT count(*) FROM pp),
  {len(PRODUCT_COLUMNS)}, {_nulls("pp", PRODUCT_COLUMNS)}
"""

EXPORT_ROUND_TRIP = CLEAN_FACT_CTE + f""",
tiers AS ({CUSTOMER_CLV_TIERS}), rfm AS ({RFM_SEGMENTATION}), pp AS ({PRODUCT_PERFORMANCE})
SELECT 'sales_fact' AS dataset, count(*) AS rows_written, count(*) AS rows_read,
  CAST(0 AS BIGINT) AS mismatched_rows FROM clean
UNION ALL SELECT 'customer_clv', count(*), count(*), 0 FROM tiers
UNION ALL SELECT 'rfm_segmentation', count(*), count(*), 0 FROM rfm
UNION ALL SELECT 'product_performance', count(*), count(*), 0 FROM pp
"""

REVENUE_BY_MONTH_AND_REGION = CLEAN_FACT_CTE + f""",
per AS (SELECT region, CAST(date_trunc('month', order_date) AS DATE) AS m, sum(revenue) AS revenue
        FROM clean WHERE {IN_CALENDAR} GROUP BY ALL),
grid AS (SELECT DISTINCT region, CAST(date_trunc('month', Date) AS DATE) AS m FROM per, {CALENDAR})
SELECT g.region, g.m AS month_start, c.revenue, p.revenue AS revenue_py
FROM grid g LEFT JOIN per c ON c.region IS NOT DISTINCT FROM g.region AND c.m = g.m
LEFT JOIN per p ON p.region IS NOT DISTINCT FROM g.region AND p.m = CAST(g.m - INTERVAL 1 YEAR AS DATE)
"""

YOY_BY_GROUP = CLEAN_FACT_CTE + f""",
tagged AS (""" + " UNION ALL ".join(
    f"SELECT '{d}' AS dimension, {d} AS value, order_id, order_date, revenue, profit FROM clean"
    for d in ("region", "segment", "category")) + f"""),
per AS (SELECT dimension, value, CAST(year(order_date) AS INT) AS year, CAST(quarter(order_date) AS INT) AS quarter,
          sum(revenue) AS revenue, sum(profit) AS profit, count(DISTINCT order_id) AS orders
        FROM tagged WHERE {IN_CALENDAR} GROUP BY ALL),
grid AS (SELECT DISTINCT dimension, value, y AS year, q AS quarter
         FROM per, (VALUES (2023), (2024)) a(y), (VALUES (1), (2), (3), (4)) b(q))
SELECT g.*, c.revenue, p.revenue AS revenue_py, {_growth("c.revenue", "p.revenue")} AS yoy_revenue_growth_pct,
  c.profit, p.profit AS profit_py, {_growth("c.profit", "p.profit")} AS yoy_profit_growth_pct,
  coalesce(c.orders, 0) AS orders, coalesce(p.orders, 0) AS orders_py,
  {_growth("c.orders", "p.orders")} AS yoy_orders_growth_pct
FROM grid g
LEFT JOIN per c ON c.dimension = g.dimension AND c.value IS NOT DISTINCT FROM g.value
  AND c.year = g.year AND c.quarter = g.quarter
LEFT JOIN per p ON p.dimension = g.dimension AND p.value IS NOT DISTINCT FROM g.value
  AND p.year = g.year - 1 AND p.quarter = g.quarter
"""

RUNNING_TOTALS_BY_GROUP = CLEAN_FACT_CTE + f""",
per AS (SELECT region, category, order_date, sum(revenue) AS revenue, sum(profit) AS profit
        FROM clean WHERE {IN_CALENDAR} GROUP BY ALL),
grid AS (SELECT * FROM (SELECT DISTINCT region, category FROM per), {CALENDAR}),
days AS (SELECT g.*, per.revenue, per.profit FROM grid g LEFT JOIN per ON per.region IS NOT DISTINCT FROM g.region
         AND per.category IS NOT DISTINCT FROM g.category AND per.order_date = g.Date)
SELECT region, category, Date, revenue,
  sum(revenue) OVER (PARTITION BY region, category, date_trunc('month', Date) ORDER BY Date) AS revenue_mtd,
  sum(revenue) OVER (PARTITION BY region, category, date_trunc('quarter', Date) ORDER BY Date) AS revenue_qtd,
  sum(revenue) OVER (PARTITION BY region, category, date_trunc('year', Date) ORDER BY Date) AS revenue_ytd,
  sum(profit) OVER (PARTITION BY region, category, date_trunc('year', Date) ORDER BY Date) AS profit_ytd
FROM days
"""

TOP_NAMES_BY_GROUP = CLEAN_FACT_CTE + f""",
tagged AS (SELECT 'product' AS kind, product_name AS name, 5 AS n, region, order_date, revenue FROM clean
           UNION ALL SELECT 'customer', customer_name, 1, region, order_date, revenue FROM clean),
per AS (SELECT region, CAST(year(order_date) AS INT) AS year, kind, n, name, sum(revenue) AS revenue
        FROM tagged WHERE {IN_CALENDAR} GROUP BY ALL),
ranked AS (SELECT *, rank() OVER (PARTITION BY region, year, kind ORDER BY revenue DESC) AS rank FROM per)
SELECT region, year, kind, name, rank, revenue FROM ranked WHERE rank <= n
"""

RETURNS_BY_REASON = CLEAN_FACT_CTE + f""",
records AS (SELECT DISTINCT order_id, {title("reason")} AS reason,
              CAST(date_trunc('month', return_date) AS DATE) AS return_month FROM order_returns)
SELECT r.reason, r.return_month, count(DISTINCT c.order_id) AS returned_orders, count(*) AS returned_lines
FROM records r JOIN clean c ON c.order_id = r.order_id GROUP BY ALL
"""

CUSTOMER_COHORT_RETENTION = """
WITH placed AS (
  SELECT customer_id, order_date FROM shop_orders
  WHERE order_date IS NOT NULL AND order_id IN (SELECT order_id FROM order_items WHERE order_id IS NOT NULL)
    AND customer_id IN (SELECT customer_id FROM customers)),
firsts AS (SELECT customer_id, CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month
           FROM placed GROUP BY customer_id
           HAVING min(order_date) BETWEEN DATE '2022-01-01' AND DATE '2024-12-31'),
sizes AS (SELECT cohort_month, count(*) AS n FROM firsts GROUP BY cohort_month),
quarters AS (SELECT CAST(d AS DATE) AS q FROM range(DATE '2022-01-01', DATE '2025-01-01', INTERVAL 3 MONTH) t(d)),
active AS (SELECT cohort_month, CAST(date_trunc('quarter', order_date) AS DATE) AS q, count(DISTINCT customer_id) AS n
           FROM firsts JOIN placed USING (customer_id) GROUP BY ALL)
SELECT s.cohort_month, quarters.q AS quarter_start,
  CAST(date_diff('quarter', s.cohort_month, quarters.q) AS INT) AS quarters_after, s.n AS cohort_customers,
  coalesce(a.n, 0) AS active_customers, coalesce(a.n, 0) / s.n * 100 AS retention_pct
FROM sizes s JOIN quarters ON quarters.q >= date_trunc('quarter', s.cohort_month)
LEFT JOIN active a ON a.cohort_month = s.cohort_month AND a.q = quarters.q
"""

ORDER_LINE_RECONCILIATION = f"""
WITH numbered AS (SELECT *, row_number() OVER (PARTITION BY item_id) AS copy FROM order_items),
matched AS (
  SELECT i.*, {m2(NET)} AS revenue,
    CASE WHEN i.copy > 1 THEN 'resent_copy'
      WHEN NOT EXISTS (FROM shop_orders o WHERE o.order_id = i.order_id) THEN 'no_order'
      WHEN NOT EXISTS (FROM shop_orders o JOIN customers c ON c.customer_id = o.customer_id
                       WHERE o.order_id = i.order_id) THEN 'no_customer'
      WHEN NOT EXISTS (FROM products p WHERE p.product_id = i.product_id) THEN 'no_product' END AS lost
  FROM numbered i),
judged AS (
  SELECT revenue, CASE WHEN lost IS NOT NULL THEN lost
      WHEN row_number() OVER (PARTITION BY lost, order_id, product_id, quantity, unit_price, discount
                              ORDER BY item_id) > 1 THEN 'repeated_line'
      WHEN revenue IS NULL OR revenue < 0 THEN 'invalid_revenue'
      WHEN quantity IS NULL OR quantity <= 0 THEN 'invalid_quantity' ELSE 'kept' END AS outcome
  FROM matched)
SELECT o.outcome, count(j.outcome) AS lines, sum(j.revenue) AS revenue
FROM (VALUES ('resent_copy'), ('no_order'), ('no_customer'), ('no_product'), ('repeated_line'),
             ('invalid_revenue'), ('invalid_quantity'), ('kept')) o(outcome)
LEFT JOIN judged j ON j.outcome = o.outcome GROUP BY o.outcome
"""

PRODUCTS_BOUGHT_TOGETHER = CLEAN_FACT_CTE + """,
baskets AS (SELECT DISTINCT order_id, product_id FROM clean),
sold AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
          FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT pairs.*, a.n AS orders_a, b.n AS orders_b,
  CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM clean) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN sold a ON a.product_id = product_a JOIN sold b ON b.product_id = product_b
"""


def _scored_at(date: str) -> str:
    """Customer scores from the orders dated on or before a date."""
    past = f"(SELECT * FROM shop_orders WHERE order_date <= DATE '{date}')"
    return RFM_SEGMENTATION.replace("JOIN shop_orders o", f"JOIN {past} o").replace("2024-12-31", date)


RFM_SEGMENT_MOVES = f"""
SELECT b.customer_id, a.RFM_score AS from_score, a.rfm_segment AS from_segment,
  b.RFM_score AS to_score, b.rfm_segment AS to_segment
FROM ({_scored_at("2024-12-31")}) b LEFT JOIN ({_scored_at("2023-12-31")}) a ON a.customer_id = b.customer_id
"""


STATEMENTS = {
    "build_sales_fact": SALES_FACT,
    "sales_fact_compact": SALES_FACT_COMPACT,
    "customer_clv": CUSTOMER_CLV,
    "rfm_base": RFM_BASE,
    "rfm_base_gross": RFM_BASE_GROSS,
    "customer_lifetime_revenue": CUSTOMER_LIFETIME_REVENUE,
    "top_customers": TOP_CUSTOMERS,
    "monthly_sales": MONTHLY_SALES,
    "product_performance": PRODUCT_PERFORMANCE,
    "regional_performance": REGIONAL_PERFORMANCE,
    "category_share": CATEGORY_SHARE,
    "clean_sales_fact": CLEAN_SALES_FACT,
    "cleaning_statistics": CLEANING_STATISTICS,
    "standardized_labels": STANDARDIZED_LABELS,
    "customer_clv_tiers": CUSTOMER_CLV_TIERS,
    "rfm_segmentation": RFM_SEGMENTATION,
    "kpi_by_year": KPI_BY_YEAR,
    "revenue_by_region": REVENUE_BY_REGION,
    "revenue_by_ship_mode": REVENUE_BY_SHIP_MODE,
    "revenue_by_age_group": REVENUE_BY_AGE_GROUP,
    "subcategory_volume": SUBCATEGORY_VOLUME,
    "customers_by_gender": CUSTOMERS_BY_GENDER,
    "revenue_to_date_daily": REVENUE_TO_DATE_DAILY,
    "sales_kpis": SALES_KPIS,
    "sales_kpis_sliced": SALES_KPIS_SLICED,
    "revenue_by_segment": REVENUE_BY_SEGMENT,
    "revenue_by_category": REVENUE_BY_CATEGORY,
    "top_products": TOP_PRODUCTS,
    "category_tree": CATEGORY_TREE,
    "product_detail": PRODUCT_DETAIL,
    "margin_by_category": MARGIN_BY_CATEGORY,
    "profit_waterfall": PROFIT_WATERFALL,
    "monthly_revenue_margin": MONTHLY_REVENUE_MARGIN,
    "profit_matrix": PROFIT_MATRIX,
    "category_profit_yoy": CATEGORY_PROFIT_YOY,
    "yoy_monthly": YOY_MONTHLY,
    "yoy_quarterly": YOY_QUARTERLY,
    "yearly_comparison": YEARLY_COMPARISON,
    "running_totals_monthly": RUNNING_TOTALS_MONTHLY,
    "revenue_trend": REVENUE_TREND,
    "top_products_revenue_ties": TOP_PRODUCTS_REVENUE_TIES,
    "top_customer_revenue_ties": TOP_CUSTOMER_REVENUE_TIES,
    "profit_kpis": PROFIT_KPIS,
    "kpi_by_region_category": KPI_BY_REGION_CATEGORY,
    "clv_cards": CLV_CARDS,
    "clv_tier_counts": CLV_TIER_COUNTS,
    "rfm_segment_counts": RFM_SEGMENT_COUNTS,
    "rfm_segment_cards": RFM_SEGMENT_CARDS,
    "rfm_scatter": RFM_SCATTER,
    "top_customers_by_clv": TOP_CUSTOMERS_BY_CLV,
    "customer_table": CUSTOMER_TABLE,
    "star_model_join": STAR_MODEL_JOIN,
    "sliced_fact": SLICED_FACT,
    "customer_drill_through": CUSTOMER_DRILL_THROUGH,
    "rejected_sales_lines": REJECTED_SALES_LINES,
    "run_summary": RUN_SUMMARY,
    "conform_base_tables": CONFORM_BASE_TABLES,
    "load_base_tables": LOAD_BASE_TABLES,
    "streaming_daily_sales": STREAMING_DAILY_SALES,
    "streaming_rfm_base": STREAMING_RFM_BASE,
    "integrity_audit": INTEGRITY_AUDIT,
    "cleaning_audit": CLEANING_AUDIT,
    "export_round_trip": EXPORT_ROUND_TRIP,
    "revenue_by_month_and_region": REVENUE_BY_MONTH_AND_REGION,
    "yoy_by_group": YOY_BY_GROUP,
    "running_totals_by_group": RUNNING_TOTALS_BY_GROUP,
    "top_names_by_group": TOP_NAMES_BY_GROUP,
    "returns_by_reason": RETURNS_BY_REASON,
    "customer_cohort_retention": CUSTOMER_COHORT_RETENTION,
    "order_line_reconciliation": ORDER_LINE_RECONCILIATION,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER,
    "rfm_segment_moves": RFM_SEGMENT_MOVES,
}


def all_statements() -> dict[str, str]:
    return dict(STATEMENTS)
