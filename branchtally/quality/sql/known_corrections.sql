-- uses: readings
SELECT table_name, line_no, column_name, text AS old_value, corrected AS new_value
FROM source_cells JOIN readings ON raw = source_cells.old_value
WHERE corrected <> text
