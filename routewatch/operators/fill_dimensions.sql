-- Raw records with missing dimension fields replaced by the sentinel.
-- needs: route_records
SELECT ANMOIS, COALESCE(CASE WHEN LSN_SEG IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE LSN_SEG END, 'NON_RENSEIGNE') AS LSN_SEG, COALESCE(CASE WHEN LSN_1 IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE LSN_1 END, 'NON_RENSEIGNE') AS LSN_1, COALESCE(CASE WHEN LSN_2 IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE LSN_2 END, 'NON_RENSEIGNE') AS LSN_2,
       COALESCE(CASE WHEN LSN_2_CONT IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE LSN_2_CONT END, 'NON_RENSEIGNE') AS LSN_2_CONT, LSN_PAX, LSN_PEQ, LSN_DRT, LSN_FRP, APT_ORIG, APT_DEST, source_file
FROM route_records
