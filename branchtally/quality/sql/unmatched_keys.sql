-- uses: star_join
SELECT lookup, key_value, count(*) AS n_sales, sum(amount) AS amount, coalesce(sum(profit), 0) AS profit,
    min(sale_date) AS first_sale, max(sale_date) AS last_sale
FROM (
    SELECT 'customer' AS lookup, customer_id AS key_value, *
    FROM star_join ANTI JOIN clean_customers USING (customer_id)
    UNION ALL SELECT 'city', city_id, * FROM star_join ANTI JOIN clean_cities USING (city_id)
    UNION ALL SELECT 'branch', branch_id, * FROM star_join ANTI JOIN clean_branches USING (branch_id)
)
WHERE key_value IS NOT NULL
GROUP BY ALL
