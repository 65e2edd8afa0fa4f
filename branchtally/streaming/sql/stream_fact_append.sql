-- uses: enriched_fact
SELECT * EXCLUDE (line_no, amount_tier, rate_diff) FROM enriched_fact
