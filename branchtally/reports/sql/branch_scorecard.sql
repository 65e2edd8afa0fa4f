-- uses: shown_sales
SELECT (row_number() OVER (ORDER BY profit DESC, branch, manager))::INT AS rank, *,
    (round_even(round(mean_rate * 10000, 7), 0) / 100)::VARCHAR || '%' AS rate_label
FROM (
    SELECT branch, manager, coalesce(sum(profit), 0) AS profit, sum(amount) AS amount, count(*) AS n_sales,
        avg(rate) AS mean_rate
    FROM shown_sales WHERE branch IS NOT NULL AND manager IS NOT NULL GROUP BY ALL
)
