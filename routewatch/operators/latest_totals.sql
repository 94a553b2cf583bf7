-- Passengers and flights of the last month, all segments.
-- needs: monthly_indicators
SELECT max(date) AS latest_month,
       COALESCE(CAST(trunc(sum(passengers) FILTER (WHERE date = (SELECT max(date) FROM monthly_indicators))) AS BIGINT), 0) AS passengers,
       COALESCE(CAST(trunc(sum(direct_flights) FILTER (WHERE date = (SELECT max(date) FROM monthly_indicators))) AS BIGINT), 0) AS direct_flights
FROM monthly_indicators
