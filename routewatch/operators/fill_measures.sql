-- Raw measure texts beside their numeric values, missing as 0.
-- needs: route_records
SELECT ANMOIS, LSN_PAX, LSN_PEQ, LSN_DRT, COALESCE(CASE WHEN regexp_full_match(replace(replace(replace(LSN_PAX, chr(8239), ''), ' ', ''), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(replace(replace(LSN_PAX, chr(8239), ''), ' ', ''), ',', '.') AS DOUBLE) END, 0.0) AS passengers,
       COALESCE(CASE WHEN regexp_full_match(replace(replace(replace(LSN_PEQ, chr(8239), ''), ' ', ''), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(replace(replace(LSN_PEQ, chr(8239), ''), ' ', ''), ',', '.') AS DOUBLE) END, 0.0) AS commercial_units, COALESCE(CASE WHEN regexp_full_match(replace(replace(replace(LSN_DRT, chr(8239), ''), ' ', ''), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(replace(replace(LSN_DRT, chr(8239), ''), ' ', ''), ',', '.') AS DOUBLE) END, 0.0) AS direct_flights
FROM route_records
