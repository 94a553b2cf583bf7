-- Each distinct period text and its first-of-month date.
-- needs: route_records
SELECT anmois, make_date(CAST(substr(anmois, 1, 4) AS INTEGER), CAST(substr(anmois, 5, 2) AS INTEGER), 1) AS date
FROM (SELECT DISTINCT ANMOIS AS anmois FROM route_records)
