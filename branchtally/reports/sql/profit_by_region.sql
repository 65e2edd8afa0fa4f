-- uses: geography_ranking
SELECT name AS region, profit FROM geography_ranking WHERE level = 'region'
