"""DuckDB reference queries for the keys and actuals of the forecast and promise jobs. Predictions are excluded."""

from plantshift.plans.inputs_sql import WITH_LINES, WITH_USABLE_LINES

DEMAND_AFTER_ORIGINS = f"""{WITH_LINES},
demand AS (
    SELECT product_name, region, date_trunc('month', order_day) AS month, sum(units) AS units FROM lines
    WHERE product_name IS NOT NULL AND region IS NOT NULL AND order_day IS NOT NULL GROUP BY ALL
),
wanted AS (
    SELECT DISTINCT start, product_name, region, start + to_months(ahead::INT) AS month
    FROM demand JOIN (VALUES (DATE '2025-10-01'), (DATE '2026-01-01')) origins(start) ON demand.month < start,
        range(3) steps(ahead)
)
SELECT strftime(start, '%Y-%m') AS origin, product_name, region, strftime(month, '%Y-%m') AS year_month,
    CASE WHEN month <= (SELECT max(month) FROM demand) THEN coalesce(units, 0)::BIGINT END AS actual_units
FROM wanted LEFT JOIN demand USING (product_name, region, month)"""

LATER_ORDER_DAYS = f"""{WITH_USABLE_LINES}
SELECT order_id, count(*) AS line_count,
    CASE WHEN count(recorded_lead_days) = count(*) THEN max(recorded_lead_days) END AS actual_days
FROM (SELECT DISTINCT line_id, order_id, recorded_lead_days, entered_at FROM usable WHERE order_id IS NOT NULL)
GROUP BY order_id HAVING max(entered_at) >= '2025-07-01'"""
