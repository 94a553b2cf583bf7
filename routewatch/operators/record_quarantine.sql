-- Raw records set aside by the cleaning or holding an unreadable measure, with the first reason.
-- needs: route_records
SELECT * FROM (
  SELECT r.*, CASE
      WHEN COALESCE(CASE WHEN LSN_SEG IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE LSN_SEG END, 'NON_RENSEIGNE') = 'NON_RENSEIGNE' THEN 'missing_segment'
      WHEN starts_with(COALESCE(CASE WHEN LSN_1 IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE LSN_1 END, 'NON_RENSEIGNE'), '_') OR starts_with(COALESCE(CASE WHEN LSN_2 IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE LSN_2 END, 'NON_RENSEIGNE'), '_') THEN 'total_row'
      WHEN (LSN_PAX IS NOT NULL AND LSN_PAX NOT IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') AND CASE WHEN regexp_full_match(replace(replace(replace(LSN_PAX, chr(8239), ''), ' ', ''), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(replace(replace(LSN_PAX, chr(8239), ''), ' ', ''), ',', '.') AS DOUBLE) END IS NULL)
        OR (LSN_PEQ IS NOT NULL AND LSN_PEQ NOT IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') AND CASE WHEN regexp_full_match(replace(replace(replace(LSN_PEQ, chr(8239), ''), ' ', ''), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(replace(replace(LSN_PEQ, chr(8239), ''), ' ', ''), ',', '.') AS DOUBLE) END IS NULL)
        OR (LSN_DRT IS NOT NULL AND LSN_DRT NOT IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') AND CASE WHEN regexp_full_match(replace(replace(replace(LSN_DRT, chr(8239), ''), ' ', ''), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(replace(replace(LSN_DRT, chr(8239), ''), ' ', ''), ',', '.') AS DOUBLE) END IS NULL)
        OR (LSN_FRP IS NOT NULL AND LSN_FRP NOT IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') AND CASE WHEN regexp_full_match(replace(replace(replace(LSN_FRP, chr(8239), ''), ' ', ''), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(replace(replace(LSN_FRP, chr(8239), ''), ' ', ''), ',', '.') AS DOUBLE) END IS NULL) THEN 'unreadable_measure'
    END AS reason
  FROM route_records r) WHERE reason IS NOT NULL
