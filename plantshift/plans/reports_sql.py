"""DuckDB reference queries for the expected report results."""

from plantshift.plans.inputs_sql import (
    WITH_LINES,
    WITH_MAPPED_LINES,
    WITH_SHIPPED_LINES,
)

_SALES = "coalesce(sum(sales), 0)::DECIMAL(28, 4) AS sales"
_PROFIT = "coalesce(sum(gross_profit), 0)::DECIMAL(28, 4) AS gross_profit"
_LEAD_TIME = (
    "count(recorded_lead_days) AS timed_lines, avg(recorded_lead_days) AS avg_lead_time"
)
ORDERS_AND_UNITS = (
    "count(DISTINCT order_id) AS order_volume, coalesce(sum(units), 0)::BIGINT AS units"
)

MARGIN_BY_REGION = f"""{WITH_LINES},
regions AS (SELECT region, {_SALES}, {_PROFIT} FROM lines WHERE region IS NOT NULL GROUP BY region)
SELECT *, gross_profit::DOUBLE / nullif(sales::DOUBLE, 0) AS profit_margin,
    (row_number() OVER (ORDER BY sales DESC, region))::INT AS sales_rank,
    (row_number() OVER (ORDER BY round(profit_margin, 14) NULLS LAST, region))::INT AS margin_rank
FROM regions"""

SALES_BY_REGION = f"SELECT region, sales, sales_rank FROM ({MARGIN_BY_REGION})"

SALES_BY_FACTORY = f"""{WITH_MAPPED_LINES}
SELECT *, sales::DOUBLE / nullif(sum(sales) OVER (), 0)::DOUBLE AS sales_share,
    (row_number() OVER (ORDER BY sales DESC, factory))::INT AS sales_rank
FROM (SELECT factory, {_SALES} FROM made GROUP BY factory)"""

FACTORY_UTILIZATION = (
    f"{WITH_MAPPED_LINES} SELECT factory, {ORDERS_AND_UNITS} FROM made GROUP BY factory"
)

SHIP_MODE_DISTRIBUTION = f"""{WITH_LINES}
SELECT ship_mode, count(*) AS line_count, count(*) / sum(count(*)) OVER () AS share,
    (row_number() OVER (ORDER BY count(*) DESC, ship_mode))::INT AS mode_rank
FROM lines WHERE ship_mode IS NOT NULL GROUP BY ship_mode"""

PRODUCT_PROFIT = f"""{WITH_LINES}
SELECT *, row_number() OVER (ORDER BY gross_profit DESC, product_name) AS profit_rank
FROM (SELECT product_name, {_PROFIT} FROM lines WHERE product_name IS NOT NULL GROUP BY product_name)"""

TOP_BOTTOM_PRODUCTS = f"""
WITH ranked AS (SELECT *, greatest(count(*) OVER () - 5, 0) AS above_bottom FROM ({PRODUCT_PROFIT}))
SELECT 'Top 5' AS category, profit_rank::INT AS place, product_name, gross_profit FROM ranked WHERE profit_rank <= 5
UNION ALL
SELECT 'Bottom 5', (profit_rank - above_bottom)::INT, product_name, gross_profit
FROM ranked WHERE profit_rank > above_bottom"""

PROFIT_CONCENTRATION = f"""{WITH_LINES},
pairs AS (
    SELECT division, product_name, {_PROFIT} FROM lines
    WHERE division IS NOT NULL AND product_name IS NOT NULL GROUP BY ALL
)
SELECT *, row_number() OVER best_first AS profit_rank,
    gross_profit::DOUBLE / (sum(gross_profit) OVER whole)::DOUBLE AS profit_share,
    (sum(gross_profit) OVER best_first)::DOUBLE / (sum(gross_profit) OVER whole)::DOUBLE AS cumulative_share
FROM pairs WHERE gross_profit > 0
WINDOW whole AS (PARTITION BY division),
    best_first AS (PARTITION BY division ORDER BY gross_profit DESC, product_name)"""

MONTHLY_DEMAND = f"""{WITH_LINES}
SELECT strftime(order_day, '%Y-%m') AS year_month, region, {ORDERS_AND_UNITS}
FROM lines WHERE order_day IS NOT NULL AND region IS NOT NULL GROUP BY ALL"""

DEMAND_GROWTH = f"""
WITH demand AS (SELECT *, (year_month || '-01')::DATE AS first_day FROM ({MONTHLY_DEMAND})),
months AS (
    SELECT unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH))::DATE AS first_day FROM demand
),
filled AS (
    SELECT region, strftime(first_day, '%Y-%m') AS year_month, coalesce(units, 0) AS units
    FROM (SELECT DISTINCT region, unnest((SELECT list(first_day) FROM months)) AS first_day FROM demand)
        LEFT JOIN demand USING (region, first_day)
)
SELECT *,
    CASE WHEN lag(units) OVER in_time > 0 THEN units / lag(units) OVER in_time - 1 END AS month_growth,
    CASE WHEN lag(units, 12) OVER in_time > 0 THEN units / lag(units, 12) OVER in_time - 1 END AS year_growth,
    CASE WHEN row_number() OVER in_time > 2 THEN avg(units) OVER (in_time ROWS 2 PRECEDING) END AS trailing_units
FROM filled WINDOW in_time AS (PARTITION BY region ORDER BY year_month)"""

DEMAND_CENTERS = f"""
SELECT region, coalesce(region_lat, 39.8283) AS region_lat, coalesce(region_lon, -98.5795) AS region_lon,
    sales, sales::DOUBLE / 10000 AS radius
FROM ({MARGIN_BY_REGION}) LEFT JOIN region_centers USING (region)"""

REGION_LOCATIONS = f"SELECT region, region_lat, region_lon FROM ({DEMAND_CENTERS})"

FACTORY_LOCATIONS = (
    f"{WITH_SHIPPED_LINES} SELECT DISTINCT factory, latitude, longitude FROM shipped"
)

_MEASURES = (
    "['distance', 'recorded_lead_days', 'sales', 'cost', 'gross_profit', 'units']"
)

CORRELATION_MATRIX = f"""{WITH_SHIPPED_LINES},
measures AS (
    SELECT [distance, recorded_lead_days, sales, cost, gross_profit, units]::DOUBLE[] AS amounts FROM enriched
),
pairs AS (
    SELECT col_a, x, unnest({_MEASURES}) AS col_b, unnest(amounts) AS y
    FROM (SELECT *, unnest({_MEASURES}) AS col_a, unnest(amounts) AS x FROM (FROM measures UNION ALL SELECT NULL))
)
SELECT col_a, col_b, count(x + y) AS pair_count,
    CASE WHEN count(DISTINCT x) FILTER (y IS NOT NULL) > 1 AND count(DISTINCT y) FILTER (x IS NOT NULL) > 1
        THEN corr(x, y) END AS corr
FROM pairs GROUP BY col_a, col_b"""

LEAD_TIME_BY_FACTORY = f"""{WITH_MAPPED_LINES}
SELECT factory, {_LEAD_TIME}, (row_number() OVER (ORDER BY avg_lead_time NULLS LAST, factory))::INT AS speed_rank
FROM made GROUP BY factory"""

LEAD_TIME_BY_SHIP_MODE = f"""{WITH_LINES}
SELECT ship_mode, {_LEAD_TIME}, (row_number() OVER (ORDER BY avg_lead_time NULLS LAST, ship_mode))::INT AS speed_rank
FROM lines WHERE ship_mode IS NOT NULL GROUP BY ship_mode"""

LEAD_TIME_BY_FACTORY_MODE = f"""{WITH_MAPPED_LINES}
SELECT factory, ship_mode, {_LEAD_TIME} FROM made WHERE ship_mode IS NOT NULL GROUP BY ALL"""

LEAD_TIME_HISTOGRAM = f"""{WITH_LINES},
settings AS (
    SELECT min(recorded_lead_days)::BIGINT AS low, max(recorded_lead_days) - low AS span, unnest([20, 25]) AS bins
    FROM lines HAVING count(recorded_lead_days) > 0
),
cuts AS (SELECT *, unnest(generate_series(1, CASE WHEN span > 0 THEN bins ELSE 1 END))::INT AS bin FROM settings)
SELECT bins, bin, low + (bin - 1) * span / bins AS lo, low + bin * span / bins AS hi,
    (SELECT count(*) FROM lines WHERE (recorded_lead_days - low) * bins >= (bin - 1) * span
        AND ((recorded_lead_days - low) * bins < bin * span OR bin = bins OR span = 0)) AS line_count
FROM cuts"""

LEAD_TIME_SUMMARY = f"""{WITH_LINES}
SELECT count(*) AS line_count, count(recorded_lead_days) AS timed_lines, avg(recorded_lead_days) AS mean_days,
    stddev_samp(recorded_lead_days) AS std_days,
    min(recorded_lead_days) AS min_days, max(recorded_lead_days) AS max_days
FROM lines"""

EXACT_ORDER_VOLUME = f"""{WITH_MAPPED_LINES}
SELECT ['factory_region', 'factory', 'region', 'total'][grouping(factory, region) + 1] AS level, factory, region,
    count(*) AS line_count, count(DISTINCT order_id) AS order_volume
FROM made WHERE order_id IS NOT NULL AND region IS NOT NULL GROUP BY CUBE (factory, region) HAVING count(*) > 0"""

ROUTE_PERCENTILES = f"""{WITH_MAPPED_LINES},
routes AS (
    SELECT factory, region, ship_mode, count(*) AS timed_lines, list_sort(list(recorded_lead_days)) AS days FROM made
    WHERE region IS NOT NULL AND ship_mode IS NOT NULL AND recorded_lead_days IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (days), days[(timed_lines * 50 + 99) // 100] AS p50_days,
    days[(timed_lines * 90 + 99) // 100] AS p90_days, days[(timed_lines * 99 + 99) // 100] AS p99_days
FROM routes"""

FREQUENT_PRODUCTS = f"""{WITH_LINES}
SELECT region, product_name, (sum(count(*)) OVER (PARTITION BY region))::BIGINT AS region_lines,
    count(*) AS line_estimate
FROM lines WHERE region IS NOT NULL AND product_name IS NOT NULL GROUP BY region, product_name
QUALIFY line_estimate * 200 >= region_lines"""

INSIGHTS = f"""
WITH regions AS ({MARGIN_BY_REGION}),
products AS ({TOP_BOTTOM_PRODUCTS}),
loads AS (SELECT *, (row_number() OVER (ORDER BY factory))::INT AS place FROM ({FACTORY_UTILIZATION}))
SELECT 'region_sales' AS section, region AS name, sales::DOUBLE AS value, sales_rank AS place FROM regions
UNION ALL SELECT 'region_margin', region, profit_margin, margin_rank FROM regions
UNION ALL SELECT 'factory_sales', factory, sales, sales_rank FROM ({SALES_BY_FACTORY})
UNION ALL SELECT 'factory_orders', factory, order_volume, place FROM loads
UNION ALL SELECT 'factory_units', factory, units, place FROM loads
UNION ALL SELECT 'ship_mode_lines', ship_mode, line_count, mode_rank FROM ({SHIP_MODE_DISTRIBUTION})
UNION ALL SELECT 'factory_lead_time', factory, avg_lead_time, speed_rank FROM ({LEAD_TIME_BY_FACTORY})
UNION ALL SELECT 'top_products', product_name, gross_profit, place FROM products WHERE category = 'Top 5'
UNION ALL SELECT 'bottom_products', product_name, gross_profit, place FROM products WHERE category = 'Bottom 5'"""
