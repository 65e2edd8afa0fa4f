-- uses: shown_sales
SELECT s.region AS home_region, c.region AS branch_region, count(*) AS n_sales,
    count(DISTINCT customer_id) AS n_customers, coalesce(sum(profit), 0) AS profit,
    count(*) / sum(count(*)) OVER (PARTITION BY s.region) AS sales_share
FROM shown_sales s
LEFT JOIN clean_branches b ON b.branch_id IS NOT DISTINCT FROM s.branch_id
LEFT JOIN clean_cities c ON c.city_id IS NOT DISTINCT FROM b.branch_city_id
GROUP BY s.region, c.region
