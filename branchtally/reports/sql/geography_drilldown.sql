-- uses: shown_sales
WITH nodes AS (
    SELECT 3 - bit_count(grouping(region, department, city)) AS depth, region, department, city, count(*) AS n_sales,
        coalesce(sum(profit), 0) AS profit
    FROM shown_sales GROUP BY ROLLUP (region, department, city) HAVING count(*) > 0
)
SELECT ['total', 'region', 'department', 'city'][n.depth + 1] AS level, n.* EXCLUDE (depth),
    n.profit / nullif(p.profit, 0) AS parent_share
FROM nodes n
LEFT JOIN nodes p ON p.depth = n.depth - 1 AND p.region IS NOT DISTINCT FROM if(n.depth > 1, n.region, NULL)
    AND p.department IS NOT DISTINCT FROM if(n.depth > 2, n.department, NULL)
