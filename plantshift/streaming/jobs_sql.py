"""DuckDB reference SQL for the final output of streaming jobs that have no batch equivalent."""

from plantshift.plans.inputs_sql import WITH_MAPPED_LINES

SLIDING_FACTORY_LOAD = f"""{WITH_MAPPED_LINES}
SELECT factory, window_start, count(*) AS line_count, coalesce(sum(units), 0)::BIGINT AS units
FROM (SELECT *, entered_at::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start FROM made) GROUP BY ALL"""
