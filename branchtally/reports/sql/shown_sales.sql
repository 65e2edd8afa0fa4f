-- uses: dashboard_load
SELECT * FROM dashboard_load WHERE region IS NOT NULL AND segment IS NOT NULL
