-- uses: shown_sales
SELECT (row_number() OVER (ORDER BY profit DESC NULLS LAST, line_no))::INT AS rank, line_no, customer_id, product,
    segment, amount, profit, rate, (round_even(round(rate * 10000, 7), 0) / 100)::VARCHAR || '%' AS rate_label
FROM shown_sales
QUALIFY rank <= 10
