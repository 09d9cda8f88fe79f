"""DuckDB SQL stating what the sales jobs return, used by the tests as an independent check."""

MONTHLY_SALES_REPORT = """
WITH months AS (
    SELECT CAST(date_trunc('month', sold_at AT TIME ZONE 'UTC') AS DATE) AS month, coalesce(category, '') AS category,
           count(*) AS sales, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
           CAST(coalesce(sum(quantity * CAST(unit_price AS DECIMAL(38, 2))), 0) AS DOUBLE) AS revenue
    FROM order_lines GROUP BY ALL)
SELECT m.*, p.revenue AS previous_revenue
FROM months m LEFT JOIN months p ON p.category = m.category AND p.month = m.month - INTERVAL 1 MONTH
"""
