-- uses: shown_sales
SELECT filter_id, shown_sales.*
FROM shown_sales JOIN saved_filters
    ON (sel_years IS NULL OR list_contains(sel_years, year))
    AND (sel_regions IS NULL OR list_contains(sel_regions, region))
    AND (sel_segments IS NULL OR list_contains(sel_segments, segment))
    AND (sel_types IS NULL OR list_contains(sel_types, product_type))
