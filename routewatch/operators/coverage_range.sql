-- First and last year of the cleaned history.
-- needs: traffic_master
SELECT min(year) AS first_year, max(year) AS last_year,
       CASE WHEN min(year) IS NOT NULL THEN CAST(min(year) AS VARCHAR) || '-' || CAST(max(year) AS VARCHAR) END AS covered_years
FROM traffic_master
