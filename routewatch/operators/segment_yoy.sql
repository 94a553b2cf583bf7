-- Rounded monthly YoY per segment against 12 rows earlier.
-- needs: monthly_sums
SELECT date, segment_label, CASE WHEN isinf(CASE WHEN p12 IS NULL THEN NULL WHEN p12 = 0 THEN CASE WHEN passengers > 0 THEN 'inf'::DOUBLE WHEN passengers < 0 THEN '-inf'::DOUBLE END ELSE (passengers / p12 - 1) * 100 END) THEN CASE WHEN p12 IS NULL THEN NULL WHEN p12 = 0 THEN CASE WHEN passengers > 0 THEN 'inf'::DOUBLE WHEN passengers < 0 THEN '-inf'::DOUBLE END ELSE (passengers / p12 - 1) * 100 END ELSE round_even((CASE WHEN p12 IS NULL THEN NULL WHEN p12 = 0 THEN CASE WHEN passengers > 0 THEN 'inf'::DOUBLE WHEN passengers < 0 THEN '-inf'::DOUBLE END ELSE (passengers / p12 - 1) * 100 END) * 100, 0) / 100 END AS passengers_yoy_pct,
       CASE WHEN isinf(CASE WHEN f12 IS NULL THEN NULL WHEN f12 = 0 THEN CASE WHEN direct_flights > 0 THEN 'inf'::DOUBLE WHEN direct_flights < 0 THEN '-inf'::DOUBLE END ELSE (direct_flights / f12 - 1) * 100 END) THEN CASE WHEN f12 IS NULL THEN NULL WHEN f12 = 0 THEN CASE WHEN direct_flights > 0 THEN 'inf'::DOUBLE WHEN direct_flights < 0 THEN '-inf'::DOUBLE END ELSE (direct_flights / f12 - 1) * 100 END ELSE round_even((CASE WHEN f12 IS NULL THEN NULL WHEN f12 = 0 THEN CASE WHEN direct_flights > 0 THEN 'inf'::DOUBLE WHEN direct_flights < 0 THEN '-inf'::DOUBLE END ELSE (direct_flights / f12 - 1) * 100 END) * 100, 0) / 100 END AS direct_flights_yoy_pct
FROM (SELECT *, lag(passengers, 12) OVER (PARTITION BY segment_label ORDER BY date) AS p12,
             lag(direct_flights, 12) OVER (PARTITION BY segment_label ORDER BY date) AS f12 FROM monthly_sums)
