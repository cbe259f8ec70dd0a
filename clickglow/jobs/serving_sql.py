"""DuckDB SQL equivalents of the jobs in ``serving``."""

from clickglow.jobs.common_sql import (
    UPDATE_HISTORY_WINDOW,
    LAST_UPDATES,
    PACKED,
    UPDATES,
)

_LAST_ENTRIES = f"""{LAST_UPDATES},
entries AS (
    SELECT 'recs:{{' || user_id || '}}' AS store_key, updated_ms, updated_ms + 30000 AS expires_ms,
           generate_subscripts(recs, 1)::INT AS rank, unnest(recs, recursive := true)
    FROM last_updates
)"""

_UNPACKED = r"""
unpacked AS (
    SELECT store_key[7:-7] AS user_id, product_id, expires_ms,
           CASE WHEN contains(packed, '|')
                THEN nullif(regexp_extract(packed, '(?s)^(.*)\|', 1), 'None') END AS title,
           try_cast(regexp_extract(packed, '\|(-?[0-9]+(\.[0-9]+)?)$', 1) AS DOUBLE) AS price
    FROM serving_meta
)"""

_IS_LIVE = (
    "(expires_ms IS NULL OR expires_ms > (SELECT min(requested_ms) FROM page_requests))"
)

COMPACTED_LISTS = f"""
WITH {_LAST_ENTRIES} SELECT store_key, product_id, rank, score, updated_ms FROM entries"""

RANKING_ROWS = (
    f"WITH {_LAST_ENTRIES} SELECT store_key, product_id, score, expires_ms FROM entries"
)

META_ROWS = f"""
WITH {_LAST_ENTRIES}
SELECT store_key || ':meta' AS store_key, product_id, {PACKED} AS packed, expires_ms FROM entries"""

DELETED_USERS = f"""
WITH {LAST_UPDATES}
SELECT user_id, updated_ms AS deleted_ms,
       (SELECT count(*) FROM serving_ranks WHERE store_key[7:-2] = user_id) AS ranks_removed,
       (SELECT count(*) FROM serving_meta WHERE store_key[7:-7] = user_id) AS meta_removed
FROM last_updates WHERE len(recs) = 0"""

KEY_EXPIRIES = """
SELECT store_key, count(*) AS entries,
       CASE WHEN expires_ms IS NULL THEN 'no_expiry' WHEN expires_ms <= now_ms THEN 'expired'
            ELSE 'live' END AS status,
       CASE WHEN expires_ms > now_ms THEN expires_ms - now_ms END AS remaining_ms
FROM (FROM serving_ranks UNION ALL BY NAME FROM serving_meta),
     (SELECT min(requested_ms) AS now_ms FROM page_requests)
GROUP BY ALL"""

LOOKED_UP_LISTS = f"""
WITH {_UNPACKED},
ranked AS (
    SELECT store_key[7:-2] AS user_id, product_id, score, row_number() OVER (
        PARTITION BY store_key ORDER BY score DESC, product_id DESC)::INT AS rank
    FROM serving_ranks WHERE {_IS_LIVE}
)
SELECT user_id, rank, product_id, score, title, price
FROM ranked LEFT JOIN (FROM unpacked WHERE {_IS_LIVE}) USING (user_id, product_id)
WHERE rank <= 10 AND user_id IN (SELECT user_id FROM page_requests)"""

UNPACKED_META = (
    f"WITH {_UNPACKED} SELECT user_id, product_id, title, price FROM unpacked"
)

INCONSISTENT_USERS = """
WITH ranks AS (SELECT store_key[7:-2] AS user_id, * FROM serving_ranks),
meta AS (SELECT store_key[7:-7] AS user_id, * FROM serving_meta),
users AS (
    SELECT user_id, count(score) AS ranked, count(packed) AS described,
           count(*) - count(packed) AS missing_meta, count(*) - count(score) AS orphan_meta,
           count(score) > 10 AS overlong,
           count(score) > 0 AND count(packed) > 0
               AND max(ranks.expires_ms) IS DISTINCT FROM max(meta.expires_ms) AS expiry_differs
    FROM ranks FULL JOIN meta USING (user_id, product_id) GROUP BY user_id
)
FROM users WHERE missing_meta > 0 OR orphan_meta > 0 OR overlong OR expiry_differs"""

META_CHANGES = f"""
WITH wanted AS (
    SELECT store_key || ':meta' AS store_key, product_id, {PACKED} AS new_packed
    FROM serving_ranks LEFT JOIN product_catalog USING (product_id)
)
SELECT store_key, product_id,
       CASE WHEN packed IS NULL THEN 'insert' WHEN new_packed IS NULL THEN 'delete'
            ELSE 'update' END AS action,
       packed AS old_packed, new_packed
FROM wanted FULL JOIN serving_meta USING (store_key, product_id)
WHERE packed IS DISTINCT FROM new_packed"""

STORE_AFTER_UPDATES = f"""
WITH {_LAST_ENTRIES}
SELECT store_key, product_id, score, NULL::VARCHAR AS packed, expires_ms FROM entries
UNION ALL
SELECT store_key || ':meta', product_id, NULL, {PACKED}, expires_ms FROM entries
UNION ALL
SELECT store_key, product_id, score, NULL, expires_ms FROM serving_ranks
WHERE store_key[7:-2] NOT IN (SELECT user_id FROM updates)
UNION ALL
SELECT store_key, product_id, NULL, packed, expires_ms FROM serving_meta
WHERE store_key[7:-7] NOT IN (SELECT user_id FROM updates)"""

STORE_TRANSACTIONS = f"""
WITH {UPDATES}
SELECT update_id, user_id, row_number() OVER history AS position,
       CASE WHEN len(recs) = 0 THEN 1 ELSE 5 END AS commands,
       coalesce(lag(len(recs)) OVER history, 0)::INT AS entries_before,
       len(recs)::INT AS entries_after
FROM updates {UPDATE_HISTORY_WINDOW}"""
