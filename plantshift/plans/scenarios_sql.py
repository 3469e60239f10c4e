"""DuckDB reference queries for the expected results of the what-if jobs that need no model."""

from plantshift.plans.inputs_sql import (
    PLANNING_RULE,
    WITH_USABLE_LINES,
    haversine_miles_sql,
)

WITH_WHAT_IF = f"""{WITH_USABLE_LINES},
usual_modes AS (
    SELECT product_name, ship_mode FROM usable GROUP BY product_name, ship_mode
    QUALIFY row_number() OVER (PARTITION BY product_name ORDER BY count(*) DESC, ship_mode) = 1
),
profiles AS (
    SELECT product_name, count(DISTINCT line_id) AS line_count,
        first(factory ORDER BY line_id, factory) AS current_factory, usual_modes.ship_mode,
        avg(sales) AS avg_sales, avg(units) AS avg_units, avg(cost) AS avg_cost, avg(gross_profit) AS avg_gross_profit
    FROM usable JOIN usual_modes USING (product_name) GROUP BY ALL
),
served AS (
    SELECT product_name, region, region_lat, region_lon, count(DISTINCT line_id) AS line_count FROM usable GROUP BY ALL
),
sites AS (SELECT DISTINCT factory, latitude, longitude FROM usable),
hauls AS (
    SELECT product_name, region, factory, ship_mode, avg_sales, avg_units, avg_cost, avg_gross_profit,
        {haversine_miles_sql("latitude", "longitude", "region_lat", "region_lon")} AS distance,
        factory = current_factory AS is_current
    FROM (SELECT *, unnest((SELECT list(sites) FROM sites), recursive := true) FROM served)
        JOIN profiles USING (product_name)
),
grid AS (
    SELECT hauls.*, CASE WHEN hauls.distance > 1.5 * home.distance THEN 'High Logistics Risk' ELSE 'OK' END AS risk_flag
    FROM hauls JOIN hauls AS home USING (product_name, region) WHERE home.is_current
),
predicted AS (SELECT *, {PLANNING_RULE} AS days FROM grid),
what_if AS (
    SELECT product_name, region, own.factory, own.distance, own.is_current, own.risk_flag,
        own.days AS predicted_lead_time, 100 * (own.days - home.days) / home.days AS pct_change,
        (row_number() OVER (
            PARTITION BY product_name, region ORDER BY round(own.days, 6), own.is_current DESC, own.factory
        ))::INT AS region_rank
    FROM predicted AS own JOIN predicted AS home USING (product_name, region) WHERE home.is_current
)"""

PRODUCT_PROFILES = f"{WITH_WHAT_IF} SELECT * FROM profiles"

PRODUCT_REGIONS = f"{WITH_WHAT_IF} SELECT product_name, region, line_count FROM served"

CANDIDATE_GRID = f"{WITH_WHAT_IF} SELECT * FROM grid"

RULE_WHAT_IF = f"{WITH_WHAT_IF} SELECT * FROM what_if"
