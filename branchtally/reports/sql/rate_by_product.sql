-- uses: product_ranking
SELECT product, rate_pct FROM product_ranking
