-- uses: clean_sales, clean_customers, clean_cities, clean_branches
SELECT s.*, customer_name, segment, is_strategic, c.city_id, city, department, region, branch, manager
FROM clean_sales s
LEFT JOIN clean_customers c ON c.customer_id = s.customer_id
LEFT JOIN clean_cities h ON h.city_id IS NOT DISTINCT FROM c.city_id
LEFT JOIN clean_branches b ON b.branch_id IS NOT DISTINCT FROM s.branch_id
