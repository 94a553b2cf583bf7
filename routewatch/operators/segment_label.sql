-- Distinct filled segment codes of kept rows and their label.
-- needs: drop_total_rows
SELECT DISTINCT LSN_SEG, CASE LSN_SEG WHEN 'INTL' THEN 'International' WHEN 'NAT' THEN 'National' ELSE LSN_SEG END AS segment_label
FROM drop_total_rows
