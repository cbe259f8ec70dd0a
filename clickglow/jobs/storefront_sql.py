"""DuckDB SQL equivalents of the jobs in ``storefront``."""

from clickglow.jobs.common_sql import CLICKS, DECAYED_SUM, RANKED_CLICKS, WEIGHT

RECENTLY_VIEWED = f"""
WITH {CLICKS},
viewed AS (
    SELECT user_id, product_id, max(received_ms) AS last_ms, count(*) AS views
    FROM clicks WHERE event_type = 'view' GROUP BY ALL
)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY last_ms DESC, product_id)::INT AS rank,
       product_id, last_ms, views, title, price
FROM viewed LEFT JOIN product_catalog USING (product_id) QUALIFY rank <= 10"""

VIEWED_NEXT = f"""
WITH {CLICKS},
steps AS (
    SELECT user_id, product_id, lead(product_id) OVER (
        PARTITION BY user_id ORDER BY received_ms, receipt_id) AS next_product_id
    FROM clicks WHERE event_type = 'view'
),
followers AS (
    SELECT product_id, next_product_id, count(DISTINCT user_id) AS users, count(*) AS moves
    FROM steps WHERE product_id <> next_product_id GROUP BY ALL
)
SELECT product_id, row_number() OVER (
           PARTITION BY product_id ORDER BY users DESC, moves DESC, next_product_id)::INT AS rank,
       next_product_id, users, moves, moves / sum(moves) OVER (PARTITION BY product_id) AS share
FROM followers QUALIFY rank <= 10"""

CO_INTEREST = f"""
WITH {RANKED_CLICKS},
tracked AS (
    SELECT user_id, product_id, count(*) OVER (PARTITION BY product_id) AS trackers
    FROM ranked WHERE rank <= 50
),
partners AS (
    SELECT a.product_id, b.product_id AS other_product_id, count(*) AS shared_users,
           count(*) / sqrt(any_value(a.trackers * b.trackers)) AS similarity
    FROM tracked a JOIN tracked b ON a.user_id = b.user_id AND a.product_id <> b.product_id
    GROUP BY ALL
)
SELECT product_id, row_number() OVER (
           PARTITION BY product_id ORDER BY round(similarity, 9) DESC, other_product_id
       )::INT AS rank,
       other_product_id, shared_users, similarity
FROM partners QUALIFY rank <= 10"""

TRENDING_PRODUCTS = f"""
WITH clicks AS (
    SELECT user_id, product_id, received_ms, {WEIGHT} AS weight, max(received_ms) OVER () AS now_ms
    FROM shop_events
),
scores AS (
    SELECT category, product_id, title, {DECAYED_SUM} AS score, count(DISTINCT user_id) AS users
    FROM clicks JOIN product_catalog USING (product_id) WHERE category IS NOT NULL GROUP BY ALL
)
SELECT category, row_number() OVER (
           PARTITION BY category ORDER BY round(score, 9) DESC, product_id)::INT AS rank,
       product_id, title, score, users
FROM scores WHERE score >= 0.05 QUALIFY rank <= 10"""

LISTS_WITH_FALLBACK = f"""
WITH {RANKED_CLICKS},
users AS (SELECT DISTINCT user_id FROM page_requests WHERE user_id IS NOT NULL),
favourites AS (
    SELECT product_id, sum(score) AS total FROM scores SEMI JOIN product_catalog USING (product_id)
    GROUP BY ALL ORDER BY round(total, 9) DESC, product_id LIMIT 20
),
offers AS (
    SELECT user_id, product_id, 'personal' AS source, score FROM ranked JOIN users USING (user_id)
    UNION ALL
    SELECT user_id, product_id, 'trending', total
    FROM (FROM users, favourites) ANTI JOIN ranked USING (user_id, product_id)
)
SELECT user_id, row_number() OVER (
           PARTITION BY user_id ORDER BY source, round(score, 9) DESC, product_id)::INT AS rank,
       product_id, source, score
FROM offers QUALIFY rank <= 10"""

PRODUCT_CLUSTERS = f"""
WITH RECURSIVE {CLICKS},
steps AS (
    SELECT user_id, product_id AS one, lag(product_id) OVER (
        PARTITION BY user_id ORDER BY received_ms, receipt_id) AS other
    FROM clicks QUALIFY one <> other
),
closest AS (
    SELECT one, other FROM (FROM steps UNION SELECT user_id, other, one FROM steps)
    GROUP BY one, other
    QUALIFY row_number() OVER (PARTITION BY one ORDER BY count(*) DESC, other) <= 3
),
links AS MATERIALIZED (FROM closest INTERSECT SELECT other, one FROM closest),
reached AS (
    SELECT DISTINCT product_id, product_id AS member FROM clicks
    UNION
    SELECT product_id, other FROM reached JOIN links ON one = member
)
SELECT product_id, min(member) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY ALL"""

CATEGORY_AFFINITY = f"""
WITH {CLICKS},
interests AS (
    SELECT user_id, coalesce(p.category, c.category) AS category, count(*) AS events,
           {DECAYED_SUM} AS score
    FROM clicks c LEFT JOIN product_catalog p USING (product_id) GROUP BY ALL
)
SELECT *, score / nullif(sum(score) OVER (PARTITION BY user_id), 0) AS share,
       row_number() OVER (PARTITION BY user_id ORDER BY events DESC, category) = 1 AS is_home
FROM interests WHERE category IS NOT NULL"""

CONVERSION_FUNNEL = f"""
WITH {CLICKS},
after_view AS (
    SELECT *, event_type = 'cart' AND bool_or(event_type = 'view') OVER (
        PARTITION BY user_id, product_id ORDER BY received_ms, receipt_id) AS is_cart
    FROM clicks
),
after_cart AS (
    SELECT *, event_type = 'purchase' AND bool_or(is_cart) OVER (
        PARTITION BY user_id, product_id ORDER BY received_ms, receipt_id) AS is_purchase
    FROM after_view
),
journeys AS (
    SELECT user_id, product_id, bool_or(is_cart) AS has_cart, bool_or(is_purchase) AS has_purchase
    FROM after_cart GROUP BY ALL HAVING bool_or(event_type = 'view')
)
SELECT category, count(*) AS viewed, count(*) FILTER (has_cart) AS carted,
       count(*) FILTER (has_purchase) AS purchased, carted / viewed AS cart_rate,
       purchased / nullif(carted, 0) AS purchase_rate
FROM journeys LEFT JOIN product_catalog USING (product_id) GROUP BY category"""

EXPERIMENT_ARMS = """
WITH shoppers AS (
    SELECT user_id, ('0x' || md5(user_id || ':ab')[:8])::BIGINT % 100 AS bucket,
           count(*) FILTER (event_type = 'purchase') AS bought,
           coalesce(sum(price) FILTER (
               event_type = 'purchase' AND isfinite(price) AND price > 0), 0) AS revenue
    FROM shop_events LEFT JOIN product_catalog USING (product_id)
    WHERE user_id IS NOT NULL GROUP BY ALL
)
SELECT CASE WHEN bucket < 50 THEN 'control' ELSE 'treatment' END AS arm, count(*) AS users,
       count(*) FILTER (bought > 0) AS buyers, sum(bought)::BIGINT AS purchases,
       avg(revenue) AS mean_revenue, stddev_samp(revenue) / sqrt(count(*)) AS revenue_std_error
FROM shoppers GROUP BY ALL"""
