-- Dashboard segment choices: Tous, then segments in code point order.
-- needs: monthly_indicators
SELECT 1 AS position, 'Tous' AS segment
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY segment_label) + 1 AS INTEGER), segment_label
FROM (SELECT DISTINCT segment_label FROM monthly_indicators WHERE segment_label IS NOT NULL)
