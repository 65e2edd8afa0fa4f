-- uses: readings
SELECT source_cells.*, text AS new_value
FROM source_cells JOIN readings ON raw = old_value
WHERE text IS DISTINCT FROM old_value
