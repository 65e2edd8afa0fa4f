-- uses: selected_sales
SELECT filter_id, 'product' AS panel, product AS label, '' AS sublabel, unnest(['profit', 'rate_pct']) AS measure,
    unnest([coalesce(sum(profit), 0), avg(rate) * 100]) AS value
FROM selected_sales WHERE product IS NOT NULL GROUP BY filter_id, product
UNION ALL
SELECT filter_id, 'month_product', month_name, product, 'profit', coalesce(sum(profit), 0)
FROM selected_sales WHERE product IS NOT NULL GROUP BY filter_id, month_name, product
UNION ALL
SELECT filter_id, 'type_tier', product_type, amount_tier, 'amount', sum(amount)
FROM selected_sales WHERE amount_tier IS NOT NULL GROUP BY filter_id, product_type, amount_tier
UNION ALL
SELECT filter_id, 'quartiles', '', '', unnest(['q1', 'q3']),
    unnest([trunc(quantile_cont(amount, 0.25)), trunc(quantile_cont(amount, 0.75))])
FROM saved_filters LEFT JOIN selected_sales USING (filter_id) GROUP BY filter_id
