-- uses: monthly_trend
SELECT month, month_name, profit FROM monthly_trend
