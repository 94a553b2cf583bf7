-- Distinct filled origin codes of kept rows and their zone name.
-- needs: drop_total_rows
SELECT DISTINCT LSN_1, CASE LSN_1 WHEN 'MÉTROPOLE' THEN 'Metropole' WHEN 'OUTRE-MER' THEN 'Outre-mer' ELSE LSN_1 END AS origin_zone
FROM drop_total_rows
