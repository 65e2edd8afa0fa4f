-- uses: clean_sales
SELECT week(sale_date)::INT AS week, count(*) AS n_sales, coalesce(sum(profit), 0) AS profit, sum(amount) AS amount
FROM clean_sales
GROUP BY ALL
