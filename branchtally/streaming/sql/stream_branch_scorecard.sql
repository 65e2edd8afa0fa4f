-- uses: shown_sales
SELECT year, month, branch, manager, count(*) AS n_sales, sum(amount) AS amount, coalesce(sum(profit), 0) AS profit,
    avg(rate) AS mean_rate
FROM shown_sales
WHERE branch IS NOT NULL AND manager IS NOT NULL
GROUP BY ALL
