-- uses: readings
-- Every raw sales record, typed, with the first line that holds the same record.
SELECT line_no, id_cliente AS customer_id, d.moment AS sale_date, p.corrected AS product, a.number AS amount,
    g.number AS profit, r.number AS rate, sucursal_venta AS branch_id, received_at,
    min(line_no) OVER (PARTITION BY id_cliente, d.text, p.text, a.text, g.text, r.text, sucursal_venta) AS first_line_no
FROM raw_sales
LEFT JOIN readings d ON d.raw = fecha
LEFT JOIN readings p ON p.raw = producto
LEFT JOIN readings a ON a.raw = monto
LEFT JOIN readings g ON g.raw = ganancia
LEFT JOIN readings r ON r.raw = rentabilidad_tasa
