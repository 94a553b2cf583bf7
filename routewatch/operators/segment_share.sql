-- Each segment's share of the month's passengers.
-- needs: monthly_indicators
SELECT date, segment_label, passengers, sum(passengers) OVER (PARTITION BY date) AS month_passengers,
       CASE WHEN sum(passengers) OVER (PARTITION BY date) <> 0
            THEN passengers / sum(passengers) OVER (PARTITION BY date) * 100 END AS share_pct
FROM monthly_indicators
