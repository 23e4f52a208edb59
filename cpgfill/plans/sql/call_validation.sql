SELECT file_name, loaded_at, chr, start, strand, coverage, percent_methylated,
       list_filter([CASE WHEN strand IS NULL OR strand NOT IN ('+', '-') THEN 'strand' END,
                    CASE WHEN coverage IS NULL THEN 'coverage_null' END,
                    CASE WHEN coverage < 0 THEN 'coverage_negative' END,
                    CASE WHEN percent_methylated IS NULL THEN 'percent_null' END,
                    CASE WHEN percent_methylated < 0 OR percent_methylated > 100 THEN 'percent_range' END,
                    CASE WHEN "end" <> start + 1 THEN 'width' END], lambda x: x IS NOT NULL) AS reasons
FROM meth_calls
WHERE (strand IS NULL OR strand NOT IN ('+', '-')) OR coverage IS NULL OR coverage < 0
   OR percent_methylated IS NULL OR percent_methylated < 0 OR percent_methylated > 100 OR "end" <> start + 1
