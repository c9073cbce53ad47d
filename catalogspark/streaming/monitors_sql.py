"""DuckDB SQL for the expected output of the monitoring streams after all input is processed."""

from catalogspark.plans.quality_sql import ERROR_RATE

DAILY_ERROR_RATES = f"""
SELECT coalesce(source, '') AS source,
       coalesce(make_timestamp(epoch_us(listed_at))::DATE::VARCHAR, 'unknown') AS listed_day,
       {ERROR_RATE}
FROM listings GROUP BY 1, 2"""

LOOKUP_HEALTH = """
SELECT endpoint, make_timestamp(epoch_us(fetched_at))::DATE AS fetched_day, count(*) AS calls,
       count(*) FILTER (http_status = 200) AS ok, count(*) FILTER (http_status = 404) AS not_found,
       count(*) FILTER (http_status = 429) AS throttled,
       calls - ok - not_found - throttled AS failed, count(*) FILTER (attempt > 1) AS retries,
       count(*) FILTER (attempt >= 3 AND (http_status IN (200, 404)) IS NOT TRUE) AS gave_up
FROM (SELECT DISTINCT * FROM lookup_responses) GROUP BY 1, 2"""
