-- uses: segment_ranking
SELECT segment, rate_diff_pct FROM segment_ranking
