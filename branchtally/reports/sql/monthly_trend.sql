-- uses: shown_sales
SELECT *, row_number() OVER (ORDER BY profit DESC, month) = 1 AS is_best,
    row_number() OVER (ORDER BY profit, month) = 1 AS is_worst
FROM (SELECT month, month_name, coalesce(sum(profit), 0) AS profit, sum(amount) AS amount FROM shown_sales GROUP BY ALL)
