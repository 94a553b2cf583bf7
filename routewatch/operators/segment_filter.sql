-- Monthly rows for the choice Tous (every segment).
-- needs: monthly_indicators
SELECT date, segment_label, passengers, direct_flights, destinations FROM monthly_indicators
