-- uses: geography_ranking
SELECT name AS department, profit FROM geography_ranking WHERE level = 'department'
