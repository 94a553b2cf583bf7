-- Each distinct period text with its year and month numbers.
-- needs: route_records
SELECT anmois, CAST(substr(anmois, 1, 4) AS INTEGER) AS year, CAST(substr(anmois, 5, 2) AS INTEGER) AS month
FROM (SELECT DISTINCT ANMOIS AS anmois FROM route_records)
