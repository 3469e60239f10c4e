"""DuckDB reference queries for the factory move jobs."""

from plantshift.plans.recommendations_sql import WITH_RANKING

_WITH_PLAN = f"""{WITH_RANKING},
plan AS (
    SELECT product_name, current_factory AS from_factory, factory AS to_factory FROM picks WHERE priority = 'balanced'
),
moves AS (SELECT * FROM plan WHERE from_factory <> to_factory),
volumes AS (SELECT DISTINCT line_id, order_id, product_name, region, units FROM usable)"""

LOAD_AFTER_MOVES = f"""{_WITH_PLAN}
SELECT factory,
    count(DISTINCT product_name) FILTER (from_factory = factory) AS products_before,
    count(DISTINCT product_name) FILTER (to_factory = factory) AS products_after,
    count(DISTINCT order_id) FILTER (from_factory = factory) AS orders_before,
    count(DISTINCT order_id) FILTER (to_factory = factory) AS orders_after,
    coalesce(sum(units) FILTER (from_factory = factory), 0)::BIGINT AS units_before,
    coalesce(sum(units) FILTER (to_factory = factory), 0)::BIGINT AS units_after
FROM sites LEFT JOIN (volumes JOIN plan USING (product_name)) ON factory IN (from_factory, to_factory)
GROUP BY factory"""

MOVE_SAVINGS = f"""{_WITH_PLAN},
saved AS (
    SELECT product_name, from_factory, to_factory, units, here.distance - there.distance AS miles
    FROM volumes JOIN moves USING (product_name)
        JOIN grid AS here USING (product_name, region) JOIN grid AS there USING (product_name, region)
    WHERE here.factory = from_factory AND there.factory = to_factory
)
SELECT product_name, from_factory, to_factory, count(*) AS line_count, sum(miles) / 500 AS days_saved,
    sum(miles * units) AS unit_miles_saved,
    row_number() OVER (ORDER BY round(days_saved, 4) DESC, product_name) AS saving_rank
FROM saved GROUP BY product_name, from_factory, to_factory"""

MAPPING_AFTER_MOVES = f"""{_WITH_PLAN}
SELECT product_name, to_factory AS factory, from_factory AS previous_factory FROM moves
UNION ALL SELECT product_name, factory, NULL FROM mapping ANTI JOIN moves USING (product_name)"""

OUTAGE_PLAN = f"""{WITH_RANKING},
backups AS (
    SELECT product_name, current_factory AS closed_factory, factory AS backup_factory, risk_count
    FROM ranking JOIN profiles USING (product_name) WHERE priority = 'balanced' AND NOT is_current
    QUALIFY row_number() OVER (PARTITION BY product_name ORDER BY factory_rank) = 1
),
taken AS (
    SELECT backups.*, gross_profit, there.predicted_lead_time - here.predicted_lead_time AS days
    FROM (SELECT DISTINCT line_id, product_name, region, gross_profit FROM usable) JOIN backups USING (product_name)
        JOIN what_if AS here USING (product_name, region) JOIN what_if AS there USING (product_name, region)
    WHERE here.factory = closed_factory AND there.factory = backup_factory
)
SELECT closed_factory, backup_factory, count(DISTINCT product_name) AS products,
    count(DISTINCT product_name) FILTER (risk_count > 0) AS risky_products, count(*) AS line_count,
    sum(gross_profit)::DECIMAL(28, 4) AS gross_profit, sum(days) AS extra_days,
    count(*) / (SELECT sum(profiles.line_count) FROM profiles WHERE current_factory = backup_factory) AS load_growth
FROM taken GROUP BY closed_factory, backup_factory"""
