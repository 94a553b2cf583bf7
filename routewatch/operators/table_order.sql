-- Place of each monthly row by date, then segment.
-- needs: monthly_indicators
SELECT row_number() OVER (ORDER BY date, segment_label) AS position, date, segment_label FROM monthly_indicators
