-- uses: trim_edge_weeks
SELECT week, n_sales, profit, amount FROM trim_edge_weeks WHERE in_base
