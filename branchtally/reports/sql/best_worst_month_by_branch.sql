-- uses: shown_sales
SELECT branch, year, count(*)::INT AS n_months,
    first(month_name ORDER BY profit DESC, month) AS best_month, max(profit) AS best_profit,
    first(month_name ORDER BY profit, month) AS worst_month, min(profit) AS worst_profit
FROM (
    SELECT branch, year, month, month_name, coalesce(sum(profit), 0) AS profit
    FROM shown_sales WHERE branch IS NOT NULL GROUP BY ALL
)
GROUP BY ALL
