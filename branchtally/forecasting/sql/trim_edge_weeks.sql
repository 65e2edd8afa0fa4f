-- uses: weekly_totals
SELECT *, row_number() OVER (ORDER BY week DESC) <= 4 AS in_base
FROM weekly_totals
WHERE week > (SELECT min(week) FROM weekly_totals) AND week < (SELECT max(week) FROM weekly_totals)
