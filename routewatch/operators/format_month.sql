-- Each month as YYYY-MM text.
-- needs: monthly_indicators
SELECT DISTINCT date, strftime(date, '%Y-%m') AS month_label FROM monthly_indicators
