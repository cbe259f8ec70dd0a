"""DuckDB reference queries for ``catalog``. Assignment jobs are omitted: DuckDB lacks Murmur3."""

FLAGGED_CATALOG = """
SELECT product_id, title, category, price,
       coalesce(trim(title, ' ') = '', true) AS no_title,
       NOT coalesce(isfinite(price) AND price > 0, false) AS no_price,
       coalesce(contains(title, '|'), false) AS has_separator
FROM product_catalog"""

CATEGORY_INDEX = """
WITH listed AS (
    SELECT *, row_number() OVER (ORDER BY catalog_pos, product_id) AS place
    FROM product_catalog WHERE category IS NOT NULL
)
SELECT category, (row_number() OVER (ORDER BY min(place)) - 1)::INT AS category_no,
       list(product_id ORDER BY place) AS products, count(*) AS product_count,
       (count(*) OVER ())::INT AS category_count
FROM listed GROUP BY category"""

_NORMALIZED_ID = "translate(trim(product_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

UNKNOWN_PRODUCTS = f"""
WITH likely AS (
    SELECT {_NORMALIZED_ID} AS loose_id, min(product_id) AS likely_product_id
    FROM product_catalog GROUP BY ALL
)
SELECT product_id, count(*) AS events, count(DISTINCT user_id) AS users,
       min(received_ms) AS first_ms, max(received_ms) AS last_ms, likely_product_id
FROM shop_events LEFT JOIN likely ON loose_id = {_NORMALIZED_ID}
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_catalog)
GROUP BY ALL"""
