-- uses: shown_sales
SELECT region, (row_number() OVER (PARTITION BY region ORDER BY profit DESC NULLS LAST, line_no))::INT AS rank,
    line_no, customer_id, product, segment, amount, profit
FROM shown_sales
QUALIFY rank <= 10
