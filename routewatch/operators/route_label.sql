-- Distinct filled origin and destination codes of kept rows and their route label.
-- needs: drop_total_rows
SELECT DISTINCT LSN_1, LSN_2, LSN_1 || ' -> ' || LSN_2 AS route_label FROM drop_total_rows
