"""DuckDB SQL equivalent of the only :mod:`orderloom.plans.forecasts` query with an exact result."""

from orderloom.plans.shipments_sql import STATUS_TRANSITIONS
from orderloom.plans.sql_fragments import FINAL_STATUSES

DELIVERY_OUTCOME_ODDS = f"""
    WITH RECURSIVE steps AS MATERIALIZED (
        SELECT company_id, from_status, to_status, transitions,
            (sum(transitions) OVER (PARTITION BY company_id, from_status))::BIGINT AS observed
        FROM ({STATUS_TRANSITIONS}) WHERE from_status NOT IN {FINAL_STATUSES}),
    walks(company_id, status, observed, reached, chance, moves) AS (
        SELECT DISTINCT company_id, from_status, observed, from_status, 1::DOUBLE, 0 FROM steps
        UNION ALL
        SELECT walks.company_id, status, walks.observed, to_status,
            sum(chance * transitions / steps.observed), moves + 1
        FROM walks JOIN steps ON steps.company_id = walks.company_id AND from_status = reached
        WHERE moves < 30 GROUP BY ALL)
    SELECT company_id, status, observed,
        sum(IF(reached = 'delivered', chance, 0)) AS p_delivered,
        sum(IF(reached = 'cancelled', chance, 0)) AS p_cancelled,
        sum(IF(reached = 'returned', chance, 0)) AS p_returned
    FROM walks GROUP BY ALL"""
