"""DuckDB SQL fragments shared by the reference queries. They favor obvious correctness over performance."""


def haversine_miles_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return f"""2 * 3956 * asin(sqrt(
        pow(sin((radians({lat2}) - radians({lat1})) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)))"""


def parse_day_first_date_sql(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}')
        AND right({expr}, 4) <> '0000' THEN try_strptime({expr}, '%d-%m-%Y')::DATE END"""


WITH_LINES = f"""
WITH lines AS (SELECT *, {parse_day_first_date_sql("order_date")} AS order_day FROM (SELECT DISTINCT * FROM order_lines))"""

WITH_MAPPED_LINES = f"""{WITH_LINES},
mapping AS (
    SELECT DISTINCT product_name, factory FROM product_factories WHERE product_name IS NOT NULL AND factory IS NOT NULL
),
made AS (SELECT * FROM lines JOIN mapping USING (product_name))"""

WITH_SHIPPED_LINES = f"""{WITH_MAPPED_LINES},
placed AS (
    SELECT lines.*, mapping.factory, latitude, longitude,
        coalesce(region_lat, 39.8283) AS region_lat, coalesce(region_lon, -98.5795) AS region_lon
    FROM lines LEFT JOIN mapping USING (product_name) LEFT JOIN factories USING (factory)
        LEFT JOIN region_centers USING (region)
),
enriched AS (SELECT *, {haversine_miles_sql("latitude", "longitude", "region_lat", "region_lon")} AS distance FROM placed),
shipped AS (SELECT * FROM enriched WHERE distance IS NOT NULL)"""

WITH_USABLE_LINES = f"""{WITH_SHIPPED_LINES},
usable AS (
    SELECT * FROM shipped
    WHERE region IS NOT NULL AND ship_mode IS NOT NULL
        AND sales IS NOT NULL AND units IS NOT NULL AND cost IS NOT NULL AND gross_profit IS NOT NULL
)"""

PLANNING_RULE = """distance / 500
    + CASE ship_mode WHEN 'Same Day' THEN 1 WHEN 'First Class' THEN 2.5 WHEN 'Second Class' THEN 4.5 ELSE 7.5 END"""
