-- uses: shown_sales
WITH holdings AS (
    SELECT *, count(*) OVER (PARTITION BY segment, product) AS holders,
        count(DISTINCT customer_id) OVER (PARTITION BY segment) AS buyers
    FROM (SELECT DISTINCT segment, customer_id, product FROM shown_sales WHERE product IS NOT NULL)
)
SELECT a.segment, a.product, b.product AS other_product, count(*) AS n_both, a.holders AS n_holders,
    count(*) / a.holders AS attach_rate, count(*) / a.holders / (b.holders / a.buyers) AS lift
FROM holdings a JOIN holdings b ON a.customer_id = b.customer_id AND a.product <> b.product
GROUP BY a.segment, a.product, b.product, a.holders, b.holders, a.buyers
