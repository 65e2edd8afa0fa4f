-- uses: shown_sales
SELECT month, product, month_name, coalesce(sum(profit), 0) AS profit
FROM shown_sales
WHERE product IS NOT NULL
GROUP BY ALL
