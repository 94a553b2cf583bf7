-- Distinct raw records occurring at least twice, with their number of copies.
-- needs: route_records
SELECT ANMOIS, LSN_SEG, LSN_1, LSN_2, LSN_2_CONT, LSN_PAX, LSN_PEQ, LSN_DRT, LSN_FRP, APT_ORIG, APT_DEST, source_file,
       count(*) AS copies
FROM route_records GROUP BY ALL HAVING count(*) >= 2
