-- uses: clean_sales, dedup_rows
WITH compared AS (
    SELECT *, min(line_no) OVER (PARTITION BY customer_id, sale_date, product, amount, profit, rate, branch_id)
        AS first_line_no
    FROM clean_sales
)
SELECT s.line_no, first_line_no, customer_id, branch_id, sale_date, amount, profit,
    concat_ws(',',
        if(a.fecha IS DISTINCT FROM b.fecha, 'fecha', NULL),
        if(a.producto IS DISTINCT FROM b.producto, 'producto', NULL),
        if(a.monto IS DISTINCT FROM b.monto, 'monto', NULL),
        if(a.ganancia IS DISTINCT FROM b.ganancia, 'ganancia', NULL),
        if(a.rentabilidad_tasa IS DISTINCT FROM b.rentabilidad_tasa, 'rentabilidad_tasa', NULL)) AS differing
FROM compared s JOIN dedup_rows a ON a.line_no = s.line_no JOIN dedup_rows b ON b.line_no = first_line_no
WHERE s.line_no > first_line_no
