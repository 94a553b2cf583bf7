-- Records per file and period year where the period's year is not the file's year.
-- needs: route_records
SELECT source_file, file_year, period_year, count(*) AS records FROM (
  SELECT source_file, TRY_CAST(regexp_extract(source_file, '([0-9]{4})\.csv$', 1) AS INTEGER) AS file_year,
         TRY_CAST(substr(ANMOIS, 1, 4) AS INTEGER) AS period_year FROM route_records)
WHERE file_year IS NOT NULL AND period_year <> file_year GROUP BY ALL
