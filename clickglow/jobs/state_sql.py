"""DuckDB SQL equivalents of the jobs in ``state``."""

from clickglow.jobs.common_sql import CLICKS, SAVED

IMPORTED_STATE = f"""
WITH {SAVED}
SELECT user_id, product_id,
       CASE WHEN product_id IS NOT NULL THEN 'ok'
            WHEN user_id IN (SELECT user_id FROM usable) THEN 'empty' ELSE 'unusable' END AS status,
       score, anchor_ms
FROM affinity_state LEFT JOIN saved USING (user_id)"""

ADVANCED_STATE = f"""
WITH {SAVED},
advanced AS (
    SELECT user_id, product_id, place, now_ms,
           score * pow(0.5, greatest(0, now_ms - anchor_ms) / 120000) AS score
    FROM saved, (SELECT min(received_ms) AS now_ms FROM shop_events)
)
SELECT user_id, product_id,
       row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, place)::INT AS rank,
       score, now_ms AS anchor_ms
FROM advanced WHERE score >= 0.05 QUALIFY rank <= 50"""

# The sweeps that retain each product, found by checking every sweep up to a loose upper bound.
_SURVIVED_SWEEPS = f"""{SAVED},
first_sweep AS (
    SELECT user_id, product_id, place,
           score * pow(0.5, greatest(0, expiry_ms - anchor_ms) / 120000) AS score
    FROM saved JOIN usable USING (user_id) WHERE expiry_ms IS NOT NULL
),
held AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, place) AS rank
    FROM first_sweep WHERE score >= 0.05 QUALIFY rank <= 50
),
survived AS (
    SELECT user_id, product_id, rank, sweep_no, score * pow(0.5, sweep_no / 60) AS swept_score
    FROM (SELECT *, unnest(range((60 * (log2(score) + 5))::BIGINT)) AS sweep_no FROM held)
    WHERE swept_score >= 0.05
)"""

EVICTION_TIMES = f"""
WITH {_SURVIVED_SWEEPS},
lives AS (SELECT user_id, max(sweep_no) + 1 AS sweeps_alive FROM survived GROUP BY ALL)
SELECT user_id, len(json_keys(payload))::INT AS products,
       expiry_ms::BIGINT + 2000 * coalesce(sweeps_alive, 0) AS cleared_ms,
       CASE WHEN expiry_ms IS NOT NULL THEN coalesce(sweeps_alive, 0) + 1 END AS sweeps
FROM usable LEFT JOIN lives USING (user_id)"""

DECAYING_LISTS = f"""
WITH {_SURVIVED_SWEEPS},
filled AS (
    SELECT user_id, sweep_no, count(*)::INT AS tracked,
           list(product_id ORDER BY rank)[:10] AS products, arg_min(swept_score, rank) AS top_score
    FROM survived GROUP BY user_id, sweep_no
),
lists AS (
    FROM filled
    UNION ALL
    SELECT user_id, count(sweep_no), 0, [], NULL
    FROM usable LEFT JOIN filled USING (user_id) WHERE expiry_ms IS NOT NULL GROUP BY user_id
)
SELECT user_id, expiry_ms::BIGINT + 2000 * sweep_no AS sweep_ms, tracked, products, top_score
FROM lists JOIN usable USING (user_id)
QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY user_id ORDER BY sweep_no)"""

REFRESH_RUNS = f"""
WITH RECURSIVE {SAVED}, {CLICKS},
span AS (
    SELECT min(received_ms) // 300000 * 300000 AS start_ms, max(received_ms) AS last_ms
    FROM shop_events
),
-- The row without a shopper carries the run's time on when nobody holds anything.
runs AS (
    SELECT start_ms AS end_ms, user_id, product_id, score, anchor_ms, 0::BIGINT AS rank
    FROM span, (SELECT user_id, product_id, score, anchor_ms FROM saved UNION ALL
                SELECT NULL, NULL, 1, 0)
    UNION ALL
    SELECT *, end_ms, row_number() OVER (
        PARTITION BY user_id ORDER BY round(score, 9) DESC, product_id) AS rank
    FROM (
        SELECT end_ms + 300000 AS end_ms, user_id, product_id,
               sum(score * pow(0.5, greatest(0, end_ms + 300000 - anchor_ms) / 120000)) AS score
        FROM (
            SELECT end_ms, user_id, product_id, score, anchor_ms FROM runs
            UNION ALL
            SELECT end_ms, c.user_id, c.product_id, weight, received_ms
            FROM runs r JOIN clicks c ON received_ms // 300000 * 300000 = end_ms
            WHERE r.user_id IS NULL
        ) AS merged
        WHERE merged.end_ms <= (SELECT last_ms FROM span)
        GROUP BY merged.end_ms, user_id, product_id
    )
    WHERE score >= 0.05 OR user_id IS NULL QUALIFY rank <= 50
)
SELECT end_ms AS run_end_ms, user_id, count(*)::INT AS tracked,
       arg_min(product_id, rank) AS top_product, sum(score) AS total_score
FROM runs WHERE rank > 0 AND user_id IS NOT NULL GROUP BY ALL"""
