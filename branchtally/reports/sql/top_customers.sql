-- uses: shown_sales
SELECT year, segment, (row_number() OVER (PARTITION BY year, segment ORDER BY profit DESC, customer_id))::INT AS rank,
    customer_id, is_strategic, n_sales, amount, profit
FROM (
    SELECT year, segment, customer_id, is_strategic, count(*) AS n_sales, sum(amount) AS amount,
        coalesce(sum(profit), 0) AS profit
    FROM shown_sales GROUP BY ALL
)
QUALIFY rank <= 10
