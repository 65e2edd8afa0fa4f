-- uses: shown_sales
SELECT coalesce(sum(profit), 0) AS profit, coalesce(sum(amount), 0) AS amount, avg(rate) * 100 AS rate_pct,
    coalesce(sum(is_strategic), 0)::BIGINT AS strategic_sales
FROM shown_sales
