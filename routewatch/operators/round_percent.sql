-- Monthly passenger YoY before and after rounding to two decimals.
-- needs: monthly_sums
SELECT date, segment_label, raw_pct, CASE WHEN isinf(raw_pct) THEN raw_pct ELSE round_even((raw_pct) * 100, 0) / 100 END AS passengers_yoy_pct
FROM (SELECT date, segment_label, CASE WHEN p12 IS NULL THEN NULL WHEN p12 = 0 THEN CASE WHEN passengers > 0 THEN 'inf'::DOUBLE WHEN passengers < 0 THEN '-inf'::DOUBLE END ELSE (passengers / p12 - 1) * 100 END AS raw_pct
      FROM (SELECT *, lag(passengers, 12) OVER (PARTITION BY segment_label ORDER BY date) AS p12 FROM monthly_sums))
