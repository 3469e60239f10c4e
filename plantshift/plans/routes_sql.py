"""DuckDB reference queries for the expected results of the lane and route jobs."""

from plantshift.plans.inputs_sql import WITH_SHIPPED_LINES, haversine_miles_sql

_WITH_LANES = f"""{WITH_SHIPPED_LINES},
routed AS (SELECT * FROM shipped WHERE region IS NOT NULL),
sites AS (SELECT DISTINCT factory, latitude, longitude FROM routed),
lanes AS (
    SELECT factory, region, ends.region_lat, ends.region_lon,
        {haversine_miles_sql("ends.latitude", "ends.longitude", "ends.region_lat", "ends.region_lon")} AS distance,
        count(line_id) AS line_count, count(*) FILTER (ship_mode IN ('Same Day', 'First Class')) AS expedited_lines
    FROM (SELECT *, unnest((SELECT list(sites) FROM sites), recursive := true)
            FROM (SELECT DISTINCT region, region_lat, region_lon FROM routed)) AS ends
        LEFT JOIN routed USING (factory, region)
    GROUP BY ALL
)"""

LANE_DISTANCES = f"{_WITH_LANES} SELECT * EXCLUDE (expedited_lines) FROM lanes"

NEAREST_FACTORY_GAP = f"""{_WITH_LANES}
SELECT own.factory, region, own.distance, own.line_count, own.expedited_lines, other.factory AS nearest_factory,
    own.distance - other.distance AS extra_miles, extra_miles * own.line_count AS extra_line_miles
FROM lanes AS own JOIN lanes AS other USING (region) WHERE own.line_count > 0
QUALIFY row_number() OVER (
    PARTITION BY own.factory, region ORDER BY other.distance, other.factory <> own.factory, other.factory) = 1"""

ROUTES_WITH_WORST_DAYS = f"""{WITH_SHIPPED_LINES}
SELECT factory, region, ship_mode, avg(recorded_lead_days) AS lead_time_days, max(recorded_lead_days) AS worst_days,
    distance, count(order_id) AS order_count
FROM shipped WHERE region IS NOT NULL AND ship_mode IS NOT NULL GROUP BY ALL"""

ROUTE_METRICS = f"SELECT * EXCLUDE (worst_days) FROM ({ROUTES_WITH_WORST_DAYS})"

STANDARDIZED_ROUTES = f"""
SELECT factory, region, ship_mode, distance, lead_time_days,
    CASE WHEN count(DISTINCT distance) OVER () = 1 THEN 0
        ELSE (distance - avg(distance) OVER ()) / stddev_pop(distance) OVER () END AS distance_z,
    CASE WHEN count(DISTINCT lead_time_days) OVER () = 1 THEN 0
        ELSE (lead_time_days - avg(lead_time_days) OVER ()) / stddev_pop(lead_time_days) OVER () END AS lead_time_z
FROM ({ROUTE_METRICS}) WHERE lead_time_days IS NOT NULL"""
