-- Distinct monitored destinations of the last month, all segments.
-- needs: monthly_indicators, destination_monitor
SELECT (SELECT max(date) FROM monthly_indicators) AS latest_month, count(DISTINCT destination) AS destinations
FROM destination_monitor WHERE date = (SELECT max(date) FROM monthly_indicators)
