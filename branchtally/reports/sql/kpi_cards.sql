-- uses: kpi_summary
SELECT *,
    if(profit >= 1e9, printf('$%.1fB', profit / 1e9), printf('$%.1fM', profit / 1e6)) AS profit_label,
    if(amount >= 1e9, printf('$%.1fB', amount / 1e9), printf('$%.1fM', amount / 1e6)) AS amount_label,
    printf('%.2f%%', rate_pct) AS rate_label, format('{:,}', strategic_sales) AS strategic_label
FROM kpi_summary
