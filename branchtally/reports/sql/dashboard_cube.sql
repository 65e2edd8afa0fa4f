-- uses: shown_sales
SELECT year, region, segment, product_type, count(*) AS n_sales, count(DISTINCT customer_id) AS n_customers,
    sum(amount) AS amount, coalesce(sum(profit), 0) AS profit, sum(is_strategic)::BIGINT AS strategic_sales,
    avg(rate) AS mean_rate
FROM shown_sales
GROUP BY CUBE (year, region, segment, product_type)
HAVING count(*) > 0
