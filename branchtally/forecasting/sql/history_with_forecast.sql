-- uses: page_forecast
SELECT week, kind, profit, trend FROM page_forecast
