"""DuckDB reference queries for the jobs that evaluate the planning rule and the distance regressions."""

from plantshift.plans.inputs_sql import PLANNING_RULE, WITH_USABLE_LINES

_WITH_TIMED_LINES = f"""{WITH_USABLE_LINES},
timed AS (
    SELECT *, recorded_lead_days AS days, strftime(entered_at, '%Y-%m') AS year_month
    FROM usable WHERE recorded_lead_days IS NOT NULL
)"""
_ERROR_METRICS = "avg(residual) AS mean_residual, sqrt(avg(residual * residual)) AS rmse, avg(abs(residual)) AS mae"

PLANNING_RULE_METRICS = f"""{_WITH_TIMED_LINES}
SELECT factory, count(*) AS line_count, {_ERROR_METRICS},
    CASE WHEN count(DISTINCT days) > 1 THEN 1 - avg(residual * residual) / var_pop(days) END AS r2
FROM (SELECT *, {PLANNING_RULE} - days AS residual FROM timed) GROUP BY factory"""

SHIP_MODE_DISTANCE_FIT = f"""{_WITH_TIMED_LINES}
SELECT ship_mode, count(*) AS line_count,
    CASE WHEN count(DISTINCT distance) > 1 THEN regr_intercept(days, distance) END AS base_days,
    CASE WHEN count(DISTINCT distance) > 1 THEN regr_slope(days, distance) * 500 END AS days_per_500_miles,
    CASE WHEN count(DISTINCT distance) > 1 AND count(DISTINCT days) > 1 THEN corr(days, distance) END AS corr
FROM timed GROUP BY ship_mode"""

MONTHLY_BACKTEST = f"""{_WITH_TIMED_LINES},
fits AS (
    SELECT months.year_month, ship_mode,
        regr_intercept(days, distance) AS intercept, regr_slope(days, distance) AS slope
    FROM (SELECT DISTINCT year_month, ship_mode FROM timed) AS months JOIN timed USING (ship_mode)
    WHERE timed.year_month < months.year_month GROUP BY ALL HAVING count(DISTINCT distance) > 1
)
SELECT year_month, count(*) AS scored_lines, {_ERROR_METRICS}
FROM (SELECT year_month, intercept + slope * distance - days AS residual
    FROM timed JOIN fits USING (year_month, ship_mode))
GROUP BY year_month"""
