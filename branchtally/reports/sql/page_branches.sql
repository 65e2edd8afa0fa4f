-- uses: selected_sales
WITH months AS (
    SELECT filter_id, month, month_name, coalesce(sum(profit), 0) AS profit FROM selected_sales GROUP BY ALL
)
SELECT filter_id, 'scorecard' AS panel, branch AS label, manager AS sublabel,
    unnest(['profit', 'amount', 'n_sales', 'rate_pct']) AS measure,
    unnest([coalesce(sum(profit), 0), sum(amount), count(*), avg(rate) * 100]) AS value
FROM selected_sales WHERE branch IS NOT NULL AND manager IS NOT NULL GROUP BY filter_id, branch, manager
UNION ALL
SELECT filter_id, 'branch_rate', branch, '', 'rate_pct', avg(rate) * 100
FROM selected_sales WHERE branch IS NOT NULL GROUP BY filter_id, branch
UNION ALL
SELECT filter_id, 'month', month_name, '', 'profit', profit FROM months
UNION ALL
SELECT filter_id, 'best_month', first(month_name ORDER BY profit DESC, month), '', 'profit', max(profit)
FROM months GROUP BY filter_id
UNION ALL
SELECT filter_id, 'worst_month', first(month_name ORDER BY profit, month), '', 'profit', min(profit)
FROM months GROUP BY filter_id
