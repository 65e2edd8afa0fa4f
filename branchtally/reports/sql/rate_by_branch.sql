-- uses: branch_rate_ranking
SELECT branch, mean_rate, rate_pct FROM branch_rate_ranking
