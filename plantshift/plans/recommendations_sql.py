"""DuckDB reference queries for the recommendation jobs that use the planning rule."""

from plantshift.plans.scenarios_sql import WITH_WHAT_IF


def _ranking_sql(source_table: str, group_key: str) -> str:
    return f"""
    SELECT *, (row_number() OVER (
        PARTITION BY {group_key}, priority ORDER BY round(composite_score, 6) DESC, is_current DESC, factory
    ))::INT AS factory_rank
    FROM (
        SELECT {group_key}, priority, factory, is_current, count(*) AS total_regions,
            count(*) FILTER (risk_flag <> 'OK') AS risk_count, avg(predicted_lead_time) AS avg_lead_time,
            avg(pct_change) AS avg_pct_change, coalesce(stddev_samp(pct_change), 0) AS std_pct_change,
            round_even(greatest(100 - std_pct_change, 0), 1) AS confidence,
            0 - 5 * avg_pct_change AS speed_score, 0 - 100 * risk_count / total_regions AS risk_score,
            CASE priority WHEN 'speed' THEN 0.9 * speed_score + 0.1 * risk_score
                WHEN 'profit' THEN 0.1 * speed_score + 0.9 * risk_score
                ELSE 0.5 * speed_score + 0.5 * risk_score END AS composite_score
        FROM {source_table} GROUP BY {group_key}, priority, factory, is_current
    )"""


WITH_RANKING = f"""{WITH_WHAT_IF},
prioritized AS (SELECT *, unnest(['speed', 'balanced', 'profit']) AS priority FROM what_if),
ranking AS ({_ranking_sql("prioritized", "product_name")}),
picks AS (SELECT * FROM ranking JOIN profiles USING (product_name) WHERE factory_rank = 1)"""

RULE_FACTORY_RANKING = f"{WITH_RANKING} SELECT * FROM ranking"

PRIORITY_SHIFT = f"""{WITH_RANKING}
SELECT product_name, speed.current_factory,
    speed.factory AS speed_factory, balanced.factory AS balanced_factory, profit.factory AS profit_factory,
    speed.composite_score AS speed_composite, balanced.composite_score AS balanced_composite,
    profit.composite_score AS profit_composite,
    speed.factory = balanced.factory AND balanced.factory = profit.factory AS priorities_agree
FROM picks AS speed JOIN picks AS balanced USING (product_name) JOIN picks AS profit USING (product_name)
WHERE speed.priority = 'speed' AND balanced.priority = 'balanced' AND profit.priority = 'profit'"""

_WITH_EXPLANATIONS = f"""{WITH_RANKING},
explained AS (
    SELECT *, concat_ws(chr(10),
        'Reason:',
        CASE WHEN avg_pct_change < 0 THEN printf('- Lead time reduced by %.1f%%', -avg_pct_change)
            WHEN avg_pct_change > 0 THEN printf('- Lead time increased by %.1f%%', avg_pct_change)
            ELSE '- No change in average lead time' END,
        '- Profit impact: ' || CASE WHEN risk_count = 0 THEN 'Low operational risk (0 regions flagged)'
            ELSE printf('%d of %d regions flagged high logistics risk', risk_count, total_regions) END,
        printf('- Confidence Score: %.1f%%', confidence)) AS reason
    FROM ranking WHERE priority = 'balanced'
)"""

CANDIDATE_REASONS = f"{_WITH_EXPLANATIONS} SELECT product_name, factory, factory_rank, reason FROM explained"

RECOMMENDATION_REPORTS = f"""{_WITH_EXPLANATIONS},
lists AS (
    SELECT product_name, string_agg(
        factory_rank || '. ' || factory || CASE WHEN is_current THEN ' (Current)' ELSE '' END
            || ' | Score: ' || replace(printf('%.1f', composite_score), '-0.0', '0.0')
            || replace(chr(10) || reason, chr(10), chr(10) || '    '),
        chr(10) ORDER BY factory_rank) AS alternatives
    FROM explained GROUP BY product_name
)
SELECT product_name, factory AS recommended_factory, is_current AS is_current_best, concat_ws(chr(10),
    'Current Factory: ' || current_factory,
    'Recommended Factory: ' || CASE WHEN is_current THEN 'Keep Current Factory (' || factory || ')' ELSE factory END,
    reason, '', '--- All Ranked Alternatives ---', alternatives) AS report_text
FROM explained JOIN lists USING (product_name) JOIN profiles USING (product_name) WHERE factory_rank = 1"""

REQUEST_ANSWERS = f"""{WITH_WHAT_IF},
asked AS (
    SELECT request_id, what_if.*,
        CASE WHEN priority IN ('speed', 'profit') THEN priority ELSE 'balanced' END AS priority
    FROM recommendation_requests JOIN what_if USING (product_name)
    WHERE coalesce(target_region, '') IN ('', region)
),
answers AS (SELECT * FROM ({_ranking_sql("asked", "request_id")}) WHERE factory_rank = 1)
SELECT request_id,
    CASE WHEN profiles.product_name IS NULL THEN 'unknown_product' WHEN factory IS NULL THEN 'region_not_served'
        ELSE 'ok' END AS status,
    answers.priority AS applied_priority, total_regions,
    CASE WHEN factory IS NOT NULL THEN profiles.current_factory END AS current_factory,
    factory AS recommended_factory, is_current AS is_current_best, composite_score, confidence
FROM recommendation_requests LEFT JOIN answers USING (request_id) LEFT JOIN profiles USING (product_name)"""
