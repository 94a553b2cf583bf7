-- Monthly totals as grouped whole-number texts.
-- needs: monthly_indicators
SELECT date, segment_label, replace(format('{:,}', CAST(trunc(passengers) AS BIGINT)), ',', ' ') AS passengers_text,
       replace(format('{:,}', CAST(trunc(direct_flights) AS BIGINT)), ',', ' ') AS direct_flights_text
FROM monthly_indicators
