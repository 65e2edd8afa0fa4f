-- uses: shown_sales
SELECT amount_tier, count(*) AS n_sales, count(*) / sum(count(*)) OVER () AS share
FROM shown_sales
WHERE amount_tier IS NOT NULL
GROUP BY amount_tier
