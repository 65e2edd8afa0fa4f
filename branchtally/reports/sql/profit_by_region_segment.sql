-- uses: shown_sales
SELECT region, segment, coalesce(sum(profit), 0) AS profit FROM shown_sales GROUP BY ALL
