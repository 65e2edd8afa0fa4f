-- uses: selected_sales
SELECT filter_id, 'kpi' AS panel, '' AS label, '' AS sublabel,
    unnest(['profit', 'amount', 'rate_pct', 'strategic_sales']) AS measure,
    unnest([coalesce(sum(profit), 0), coalesce(sum(amount), 0), avg(rate) * 100,
        coalesce(sum(is_strategic), 0)]) AS value
FROM saved_filters LEFT JOIN selected_sales USING (filter_id) GROUP BY filter_id
UNION ALL
SELECT filter_id, 'month', month_name, '', unnest(['profit', 'amount']), unnest([coalesce(sum(profit), 0), sum(amount)])
FROM selected_sales GROUP BY filter_id, month_name
UNION ALL
SELECT filter_id, 'product_type', product_type, '', unnest(['profit', 'share']),
    unnest([earned, earned / nullif(whole, 0)])
FROM (
    SELECT filter_id, product_type, coalesce(sum(profit), 0) AS earned,
        sum(sum(profit)) OVER (PARTITION BY filter_id) AS whole
    FROM selected_sales GROUP BY filter_id, product_type
)
