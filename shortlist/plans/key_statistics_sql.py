"""DuckDB reference queries that compute exact values for the approximate key statistics."""

from shortlist.plans.key_statistics import KEY_SETS

APPROX_HOT_KEYS = """
SELECT key_name, key_value, count(*) AS line_count
FROM (UNPIVOT (SELECT srch_destination_id, hotel_market, user_location_city, user_id
               FROM search_log)
      ON COLUMNS(*) INTO NAME key_name VALUE key_value)
GROUP BY ALL HAVING 200 * count(*) >= (SELECT count(*) FROM search_log)"""

EXACT_KEY_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS key_set, event_month, count(*) AS line_count,
           count(DISTINCT ({", ".join(keys)})) AS key_count
    FROM (SELECT *, unnest([strftime(date_time, '%Y-%m'), 'all']) AS event_month FROM search_log)
    WHERE {" AND ".join(f"{key} IS NOT NULL" for key in keys)} GROUP BY ALL"""
    for name, keys in KEY_SETS.items()
)
