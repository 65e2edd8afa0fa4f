-- uses: product_ranking
SELECT product, profit FROM product_ranking
