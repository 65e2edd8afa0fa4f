-- uses: readings
-- Every customer record, cleaned: those of the source have a line_no, later ones an update_no.
SELECT line_no, id AS customer_id, n.corrected AS customer_name, s.category AS segment,
    coalesce(try_cast(trunc(f.number) AS INT), 0) AS is_strategic, ciudad AS city_id, update_no, changed_at
FROM (FROM raw_customers UNION ALL BY NAME SELECT DISTINCT * FROM customer_updates)
LEFT JOIN readings n ON n.raw = nombre
LEFT JOIN readings s ON s.raw = segmento
LEFT JOIN readings f ON f.raw = cliente_estrategico
