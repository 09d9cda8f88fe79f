"""DuckDB SQL stating what the jobs on the API's use return, used by the tests as an independent check."""

DASHBOARD_PAGE_RUNS = """
WITH paused AS (
    SELECT *, requested_at - lag(requested_at) OVER (PARTITION BY client ORDER BY requested_at, request_id)
              < INTERVAL 15 SECOND AS goes_on FROM api_requests),
numbered AS (
    SELECT *, count(*) FILTER (WHERE goes_on IS NOT TRUE)
              OVER (PARTITION BY client ORDER BY requested_at, request_id ROWS UNBOUNDED PRECEDING) AS run FROM paused)
SELECT client, min(requested_at) AS started_at, max(requested_at) AS ended_at, count(*) AS requests,
       count(*) - count(DISTINCT row(endpoint, category, min_price, max_price, min_rating, top_n, skip, row_limit)) AS repeated
FROM numbered GROUP BY client, run
"""
