-- uses: selected_sales
SELECT filter_id, line_no, year, region, segment, product_type, amount, profit FROM selected_sales
