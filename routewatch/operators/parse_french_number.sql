-- Each distinct non-null measure text and its parsed value.
-- needs: route_records
SELECT raw, CASE WHEN regexp_full_match(replace(replace(replace(raw, chr(8239), ''), ' ', ''), ',', '.'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(replace(replace(raw, chr(8239), ''), ' ', ''), ',', '.') AS DOUBLE) END AS value FROM (
  SELECT LSN_PAX AS raw FROM route_records UNION SELECT LSN_PEQ FROM route_records
  UNION SELECT LSN_DRT FROM route_records UNION SELECT LSN_FRP FROM route_records) WHERE raw IS NOT NULL
