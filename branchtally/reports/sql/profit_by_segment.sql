-- uses: segment_ranking
SELECT segment, profit FROM segment_ranking
