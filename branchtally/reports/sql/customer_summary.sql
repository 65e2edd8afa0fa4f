-- uses: star_join
WITH main_products AS (
    SELECT customer_id, first(product ORDER BY profit DESC, product) AS main_product
    FROM (SELECT customer_id, product, coalesce(sum(profit), 0) AS profit FROM clean_sales GROUP BY ALL)
    WHERE product IS NOT NULL
    GROUP BY ALL
)
SELECT customer_id, segment, is_strategic, count(*) AS n_sales, sum(amount) AS amount,
    coalesce(sum(profit), 0) AS profit, avg(rate) AS mean_rate,
    min(sale_date) AS first_sale, max(sale_date) AS last_sale,
    count(DISTINCT product)::INT AS n_products, main_product
FROM star_join LEFT JOIN main_products USING (customer_id)
GROUP BY ALL
