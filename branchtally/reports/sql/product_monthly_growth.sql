-- uses: shown_sales
WITH months AS (
    SELECT product, year, month, coalesce(sum(profit), 0) AS profit
    FROM shown_sales WHERE product IS NOT NULL GROUP BY ALL
)
SELECT m.*, 100 * (m.profit / nullif(p.profit, 0) - 1) AS month_growth_pct,
    100 * (m.profit / nullif(y.profit, 0) - 1) AS year_growth_pct,
    sum(m.profit) OVER (PARTITION BY m.product, m.year ORDER BY m.month) AS year_to_date
FROM months m
LEFT JOIN months p ON p.product = m.product AND p.year * 12 + p.month = m.year * 12 + m.month - 1
LEFT JOIN months y ON y.product = m.product AND y.year = m.year - 1 AND y.month = m.month
