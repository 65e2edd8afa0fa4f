-- uses: shown_sales
SELECT *,
    (row_number() OVER (PARTITION BY level ORDER BY if(level = 'department', 1, -1) * profit, name))::INT AS position
FROM (
    SELECT level, name, coalesce(sum(profit), 0) AS profit
    FROM shown_sales UNPIVOT (name FOR level IN (region, department, city))
    GROUP BY ALL
)
