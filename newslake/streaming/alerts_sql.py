"""DuckDB reference queries for the alert streams, evaluated over all polls as a single batch."""

from newslake.sources.deliveries_sql import FEED_CTE, instant, month

STREAM_LATE_ARTICLES = f"""
WITH {FEED_CTE}, dated AS (
    SELECT _id, poll_id, fetched_at, {instant("pub_date")} AS published,
        epoch_us(fetched_at) - epoch_us(published) AS delay
    FROM first_fed
)
SELECT _id, poll_id, fetched_at, published AS pub_date, delay // 3600000000 AS delay_hours,
    {month("published")} < {month("fetched_at")} AS earlier_month
FROM dated WHERE delay > 24 * 3600000000
"""

UNSTORED_FEED_ARTICLES = f"WITH {FEED_CTE} SELECT _id, poll_id, section_name FROM first_fed ANTI JOIN articles USING (_id)"
