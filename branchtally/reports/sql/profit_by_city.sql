-- uses: geography_ranking
SELECT name AS city, profit FROM geography_ranking WHERE level = 'city'
