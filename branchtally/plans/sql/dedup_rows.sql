-- uses: readings
SELECT min(line_no) AS line_no, id_cliente, d.text AS fecha, p.text AS producto, a.text AS monto, g.text AS ganancia,
    r.text AS rentabilidad_tasa, sucursal_venta
FROM raw_sales
LEFT JOIN readings d ON d.raw = fecha
LEFT JOIN readings p ON p.raw = producto
LEFT JOIN readings a ON a.raw = monto
LEFT JOIN readings g ON g.raw = ganancia
LEFT JOIN readings r ON r.raw = rentabilidad_tasa
GROUP BY ALL
