"""DuckDB reference queries for the data preparation checks."""

from plantshift.plans.inputs_sql import WITH_MAPPED_LINES, WITH_SHIPPED_LINES

ENRICHED_LINES = f"""{WITH_SHIPPED_LINES}
SELECT line_id, factory, product_name, division, region, latitude, longitude, region_lat, region_lon, distance
FROM enriched"""

CLEAN_ORDERS_DETERMINISTIC_COLUMNS = f"""{WITH_SHIPPED_LINES}
SELECT line_id, factory, order_id, order_day AS order_date, ship_mode, customer_id, division, region, product_name,
    sales, units, cost, gross_profit, latitude, longitude, region_lat, region_lon, distance
FROM shipped WHERE order_day IS NOT NULL OR coalesce(shipped.order_date, '') = ''"""

REJECTED_LINES = f"""{WITH_SHIPPED_LINES}
SELECT line_id, factory, order_date, product_name,
    CASE WHEN order_date <> '' AND order_day IS NULL THEN 'bad_date'
        WHEN factory IS NULL THEN 'unmapped_product'
        WHEN factory NOT IN (SELECT factory FROM factories) THEN 'unknown_factory'
        WHEN distance IS NULL THEN 'no_coordinates' END AS reason
FROM enriched WHERE reason IS NOT NULL"""

LINES_WITH_COPY_COUNTS = "SELECT *, count(*) AS copies FROM order_lines GROUP BY ALL"

MAPPING_AUDIT = f"""{WITH_MAPPED_LINES},
counts AS (
    SELECT product_name,
        (SELECT count(*) FROM lines WHERE product_name = named.product_name) AS line_count,
        (SELECT count(*) FROM mapping WHERE product_name = named.product_name) AS factory_count,
        (SELECT count(latitude + longitude) FROM mapping JOIN factories USING (factory)
            WHERE product_name = named.product_name) AS located_count
    FROM (SELECT product_name FROM lines UNION SELECT product_name FROM product_factories) AS named
    WHERE product_name IS NOT NULL
)
SELECT *,
    CASE WHEN factory_count = 0 THEN 'unmapped' WHEN located_count < factory_count THEN 'unlocated'
        WHEN factory_count > 1 THEN 'several_factories' WHEN line_count = 0 THEN 'never_ordered' ELSE 'ok' END AS status
FROM counts"""

DIVISION_REPRESENTATIVES = """
SELECT division, min(line_id) AS line_id, arg_min(product_name, line_id) AS product_name FROM order_lines
WHERE division IN ('Chocolate', 'Sugar', 'Other') AND product_name IS NOT NULL GROUP BY division"""
