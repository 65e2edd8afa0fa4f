-- uses: sales_records
SELECT line_no, sale_date, year(sale_date)::INT AS year, month(sale_date)::INT AS month,
    quarter(sale_date)::INT AS quarter, week(sale_date)::INT AS week
FROM sales_records
