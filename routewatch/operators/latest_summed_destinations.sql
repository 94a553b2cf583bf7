-- Per-segment destination counts of the last month added together.
-- needs: monthly_indicators
SELECT max(date) AS latest_month,
       COALESCE(CAST(sum(destinations) FILTER (WHERE date = (SELECT max(date) FROM monthly_indicators)) AS BIGINT), 0) AS destinations
FROM monthly_indicators
