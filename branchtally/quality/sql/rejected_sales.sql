-- uses: clean_sales
SELECT line_no,
    CASE WHEN first_line_no < line_no THEN 'repeat' WHEN customer_id IS NULL THEN 'no_customer'
        WHEN sale_date IS NULL THEN 'bad_date' ELSE 'bad_amount' END AS reason,
    nullif(first_line_no, line_no) AS first_line_no, id_cliente, fecha, monto
FROM sales_records JOIN raw_sales USING (line_no) ANTI JOIN clean_sales USING (line_no)
