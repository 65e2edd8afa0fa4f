-- uses: sales_records
SELECT line_no, amount, profit, rate FROM sales_records
