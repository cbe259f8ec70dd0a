"""DuckDB reference queries for the jobs in ``affinity``."""

from clickglow.jobs.common_sql import (
    CLICKS,
    DECAYED_SUM,
    RANKED,
    RANKED_CLICKS,
    SERVED_TOP_TEN,
)

WEIGHTED_CLICKS = f"""
WITH {CLICKS} SELECT receipt_id, user_id, product_id, event_type, weight FROM clicks"""

AFFINITY_SCORES = f"""
WITH {CLICKS}
SELECT user_id, product_id, {DECAYED_SUM} AS score, count(*) AS events, max(received_ms) AS last_ms
FROM clicks GROUP BY ALL"""

RANKED_PRODUCTS = (
    f"WITH {RANKED_CLICKS} SELECT user_id, product_id, rank, score FROM ranked"
)

CAPPED_PRODUCTS = f"""
WITH {RANKED_CLICKS}
SELECT user_id, list(product_id ORDER BY rank) FILTER (rank <= 50) AS kept,
       arg_max(score, rank) FILTER (rank <= 50) AS weakest_kept,
       count(*) FILTER (rank > 50) AS dropped,
       coalesce(sum(score) FILTER (rank > 50), 0) AS dropped_score
FROM ranked GROUP BY ALL"""

TOP_TEN = f"WITH {RANKED_CLICKS} {SERVED_TOP_TEN}"

COLLECTED_LISTS = f"""
WITH {RANKED_CLICKS}, served AS ({SERVED_TOP_TEN}),
lists AS (
    SELECT user_id, list(struct_pack(product_id, title, price, score) ORDER BY rank) AS recs
    FROM served GROUP BY ALL
)
SELECT user_id, coalesce(recs, []) AS recs,
       (SELECT max(received_ms) FROM shop_events)::DOUBLE AS updated_ms
FROM (SELECT DISTINCT user_id FROM shop_events WHERE user_id IS NOT NULL)
LEFT JOIN lists USING (user_id)"""

MAPPED_TOP_TEN = f"""
WITH mapped AS (
    SELECT 'user-' || user_id AS user_id, try(props ->> '$.k') AS product_id,
           CASE event_type WHEN 'click' THEN 1.5 WHEN 'signup' THEN 4 WHEN 'purchase' THEN 8
                ELSE 1 END::DOUBLE AS weight,
           max(epoch_us(ts) // 1000) OVER () - epoch_us(ts) // 1000 AS age_ms
    FROM events
),
scores AS (
    SELECT user_id, product_id, sum(weight * pow(0.5, age_ms / 86400000)) AS score
    FROM mapped WHERE user_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
), {RANKED}
SELECT user_id, rank, product_id, p_name AS title, p_retailprice AS price, round(score, 4) AS score
FROM ranked LEFT JOIN part ON p_partkey::VARCHAR = product_id WHERE rank <= 10"""

EVENT_TIME_TOP_TEN = f"""
WITH {CLICKS},
scores AS (
    SELECT user_id, product_id, {DECAYED_SUM} AS arrival_score,
           sum(weight * pow(0.5, (now_ms - least(clicked_ms, received_ms)) / 120000)) AS score
    FROM (SELECT *, epoch_us(event_ts) // 1000 AS clicked_ms FROM clicks) GROUP BY ALL
), {RANKED}
SELECT user_id, rank, product_id, score, arrival_score FROM ranked WHERE rank <= 10"""

_RECURSIVE_SCORES = f"""
WITH RECURSIVE {CLICKS},
numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (
        PARTITION BY user_id, product_id ORDER BY received_ms, receipt_id) AS step
    FROM clicks
),
steps AS (
    SELECT user_id, product_id, step, receipt_id, received_ms, weight, 0::DOUBLE AS score_before
    FROM numbered WHERE step = 1
    UNION ALL
    SELECT * EXCLUDE (remainder), CASE WHEN remainder < 0.05 THEN 0 ELSE remainder END
    FROM (
        SELECT n.user_id, n.product_id, n.step, n.receipt_id, n.received_ms, n.weight,
               (s.score_before + s.weight) * pow(0.5, (n.received_ms - s.received_ms) / 120000)
                   AS remainder
        FROM steps s JOIN numbered n
          ON n.user_id = s.user_id AND n.product_id = s.product_id AND n.step = s.step + 1
    )
)"""

RUNNING_SCORES = f"""{_RECURSIVE_SCORES}
SELECT receipt_id, user_id, product_id, score_before, score_before + weight AS score_after
FROM steps"""

SCORES_WITH_EVICTION = f"""{_RECURSIVE_SCORES}
SELECT user_id, product_id, arg_max(score_before + weight, step) AS score,
       max(received_ms) AS last_ms, count(*) FILTER (step > 1 AND score_before = 0) AS restarts
FROM steps GROUP BY ALL"""

TOP_TEN_AT_REQUESTS = f"""
WITH {CLICKS},
scores AS (
    SELECT request_id, product_id,
           sum(weight * pow(0.5, (requested_ms - received_ms) / 120000)) AS score
    FROM (SELECT DISTINCT request_id, user_id, requested_ms FROM page_requests)
    JOIN clicks USING (user_id) WHERE received_ms <= requested_ms GROUP BY ALL
)
SELECT request_id, row_number() OVER (
           PARTITION BY request_id ORDER BY round(score, 9) DESC, product_id)::INT AS rank,
       product_id, score
FROM scores WHERE score >= 0.05 QUALIFY rank <= 10"""

HALF_LIFE_HIT_RATES = f"""
WITH {CLICKS},
tried AS (SELECT unnest([30, 120, 600, 1800]) AS half_life_s),
purchases AS (FROM clicks WHERE event_type = 'purchase'),
scores AS (
    SELECT half_life_s, p.receipt_id, p.product_id AS bought, c.product_id,
           sum(c.weight * pow(0.5, (p.received_ms - c.received_ms) / 1000 / half_life_s)) AS score
    FROM tried, purchases p JOIN clicks c ON c.user_id = p.user_id AND c.received_ms < p.received_ms
    GROUP BY ALL
),
found AS (
    SELECT half_life_s, row_number() OVER (
        PARTITION BY half_life_s, receipt_id ORDER BY round(score, 9) DESC, product_id) AS rank
    FROM scores WHERE score >= 0.05 QUALIFY rank <= 10 AND product_id = bought
)
SELECT half_life_s, (SELECT count(*) FROM purchases) AS purchases, count(rank) AS hits,
       count(rank) / (SELECT nullif(count(*), 0) FROM purchases) AS hit_rate,
       coalesce(sum(1 / rank), 0) / (SELECT nullif(count(*), 0) FROM purchases)
           AS mean_reciprocal_rank
FROM tried LEFT JOIN found USING (half_life_s) GROUP BY half_life_s"""
