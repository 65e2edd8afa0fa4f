-- uses: top_sales
SELECT rank AS "#", customer_id AS "Cliente", product AS "Producto", segment AS "Segmento", amount AS "Monto ($)",
    profit AS "Ganancia ($)", rate_label AS "Tasa"
FROM top_sales
