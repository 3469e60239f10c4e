"""DuckDB reference queries for the jobs that apply corrections."""

from plantshift.plans.exchange_sql import INGESTED_ORDERS
from plantshift.plans.inputs_sql import parse_day_first_date_sql
from plantshift.plans.recommendations_sql import WITH_RANKING
from plantshift.plans.reports_sql import MONTHLY_DEMAND, ORDERS_AND_UNITS

_VALUE_COLUMNS = """order_id, order_date, ship_mode, division, region, product_name, sales, units, cost, gross_profit,
    recorded_lead_days"""

LATEST_CHANGES = f"""
SELECT line_id, change_id, changed_at, cancelled, {_VALUE_COLUMNS},
    count(DISTINCT change_id) OVER (PARTITION BY line_id) AS change_count
FROM order_corrections QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY changed_at DESC, change_id DESC) = 1"""

CORRECTED_ORDERS = f"""
SELECT line_id, {_VALUE_COLUMNS}, change_id FROM ({LATEST_CHANGES}) WHERE NOT cancelled
UNION SELECT line_id, {_VALUE_COLUMNS}, NULL FROM order_lines ANTI JOIN order_corrections USING (line_id)"""

RESTATED_DEMAND = f"""
WITH corrected AS (SELECT *, strftime({parse_day_first_date_sql("order_date")}, '%Y-%m') AS year_month FROM ({CORRECTED_ORDERS})),
restated AS (
    SELECT year_month, region, {ORDERS_AND_UNITS} FROM corrected
    WHERE year_month IS NOT NULL AND region IS NOT NULL GROUP BY ALL
)
SELECT year_month, region, coalesce(restated.order_volume, 0) AS order_volume, coalesce(restated.units, 0) AS units,
    coalesce(restated.order_volume, 0) - coalesce(original.order_volume, 0) AS order_volume_change,
    coalesce(restated.units, 0) - coalesce(original.units, 0) AS units_change
FROM restated FULL JOIN ({MONTHLY_DEMAND}) AS original USING (year_month, region)"""

_LANDED_LINES = f"""
SELECT * REPLACE (strftime(order_date, '%d-%m-%Y') AS order_date), NULL AS recorded_lead_days
FROM ({INGESTED_ORDERS}) JOIN (SELECT file_id, landed_at FROM order_files) USING (file_id)
    ANTI JOIN order_lines USING (line_id)
WHERE line_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY landed_at DESC, file_id DESC, line_no DESC) = 1"""

_BALANCED_PICKS = f"""{WITH_RANKING}
SELECT product_name, line_count, factory, composite_score FROM picks WHERE priority = 'balanced'"""

CHANGED_PICKS = f"""
WITH refreshed AS (
    SELECT line_id, {_VALUE_COLUMNS} FROM ({CORRECTED_ORDERS})
    UNION ALL SELECT line_id, {_VALUE_COLUMNS} FROM ({_LANDED_LINES}) ANTI JOIN order_corrections USING (line_id)
),
earlier AS ({_BALANCED_PICKS}),
later AS (WITH order_lines AS (SELECT * FROM refreshed) SELECT * FROM ({_BALANCED_PICKS}))
SELECT product_name,
    CASE WHEN earlier.factory IS NULL THEN 'new' WHEN later.factory IS NULL THEN 'dropped'
        WHEN earlier.factory <> later.factory THEN 'changed' ELSE 'same' END AS status,
    coalesce(earlier.line_count, 0) AS lines_before, coalesce(later.line_count, 0) AS lines_after,
    earlier.factory AS factory_before, later.factory AS factory_after,
    earlier.composite_score AS score_before, later.composite_score AS score_after
FROM earlier FULL JOIN later USING (product_name)"""
