-- uses: shown_sales
WITH ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY year, quarter ORDER BY profit DESC, branch, manager))::INT AS rank
    FROM (
        SELECT year, quarter, branch, manager, coalesce(sum(profit), 0) AS profit
        FROM shown_sales WHERE branch IS NOT NULL AND manager IS NOT NULL GROUP BY ALL
    )
)
SELECT q.*, p.rank AS previous_rank, p.rank - q.rank AS places_gained
FROM ranked q
LEFT JOIN ranked p
    ON p.branch = q.branch AND p.manager = q.manager AND p.year * 4 + p.quarter = q.year * 4 + q.quarter - 1
