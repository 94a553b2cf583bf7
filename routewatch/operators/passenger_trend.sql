-- Monthly passengers of International and National.
-- needs: monthly_indicators
SELECT date, segment_label, passengers FROM monthly_indicators WHERE segment_label IN ('International', 'National')
