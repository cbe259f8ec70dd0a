"""DuckDB reference queries for the expected output of the ``recommend`` jobs."""

from clickglow.jobs.common_sql import PARSED, RANKED, SCORES, SERVED_TOP_TEN, WEIGHT

BACKFILLED_TOP_TEN = f"""
WITH {PARSED},
clicks AS (
    SELECT *, {WEIGHT} AS weight, (SELECT max(received_ms) FROM parsed) AS now_ms
    FROM parsed WHERE user_id IS NOT NULL AND product_id IS NOT NULL
), {SCORES}, {RANKED}
{SERVED_TOP_TEN}"""
