-- uses: shown_sales
SELECT *, profit / nullif(sum(profit) OVER (), 0) AS share
FROM (SELECT product_type, coalesce(sum(profit), 0) AS profit FROM shown_sales GROUP BY ALL)
