-- uses: sales_records
SELECT * EXCLUDE (received_at, first_line_no)
FROM sales_records
WHERE line_no = first_line_no AND customer_id IS NOT NULL AND sale_date IS NOT NULL AND amount IS NOT NULL
