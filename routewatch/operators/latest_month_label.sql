-- Data month label of the summary.
-- needs: executive_summary
SELECT max(latest_data_month) AS latest_data_month FROM executive_summary
