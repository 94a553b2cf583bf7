-- Filled records without the unlabelled and total rows.
-- needs: fill_dimensions
SELECT * FROM fill_dimensions
WHERE LSN_SEG <> 'NON_RENSEIGNE' AND NOT starts_with(LSN_1, '_') AND NOT starts_with(LSN_2, '_')
