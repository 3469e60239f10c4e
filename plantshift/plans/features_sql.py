"""DuckDB reference queries for the feature jobs."""

from plantshift.plans.inputs_sql import WITH_USABLE_LINES


def _category_codes_sql(source: str) -> str:
    return f"""
    SELECT *, (row_number() OVER (PARTITION BY feature ORDER BY value) - 1)::INT AS code
    FROM (SELECT DISTINCT unnest(['product_name', 'factory', 'region', 'ship_mode']) AS feature,
        unnest([product_name, factory, region, ship_mode]) AS value FROM {source})"""


LEAD_TIME_FEATURES = f"""{WITH_USABLE_LINES}
SELECT line_id, product_name, factory, region, ship_mode, sales::DOUBLE AS sales, units::DOUBLE AS units,
    cost::DOUBLE AS cost, gross_profit::DOUBLE AS gross_profit, distance, recorded_lead_days AS lead_time_days
FROM usable"""

CATEGORY_CODES = f"{WITH_USABLE_LINES} {_category_codes_sql('usable')}"

ENCODED_NEW_LINES = f"""{WITH_USABLE_LINES},
codes AS ({_category_codes_sql("usable WHERE entered_at < '2025-01-01'")}),
encoded AS (
    SELECT line_id, factory,
        (SELECT code FROM codes WHERE feature = 'product_name' AND value = product_name) AS product_code,
        (SELECT code FROM codes WHERE feature = 'factory' AND value = factory) AS factory_code,
        (SELECT code FROM codes WHERE feature = 'region' AND value = region) AS region_code,
        (SELECT code FROM codes WHERE feature = 'ship_mode' AND value = ship_mode) AS ship_mode_code
    FROM usable WHERE entered_at >= '2025-01-01'
)
SELECT *, product_code + factory_code + region_code + ship_mode_code IS NOT NULL AS accepted FROM encoded"""
