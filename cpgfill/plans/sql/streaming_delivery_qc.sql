SELECT file_name, loaded_at, count(*) AS n_rows,
  count(*) FILTER (WHERE (strand IS NULL OR strand NOT IN ('+', '-')) OR coverage IS NULL OR coverage < 0
     OR percent_methylated IS NULL OR percent_methylated < 0 OR percent_methylated > 100 OR "end" <> start + 1) AS n_flagged,
  count(*) FILTER (WHERE strand = '+') AS n_plus, count(*) FILTER (WHERE strand = '-') AS n_minus,
  count(*) FILTER (WHERE coverage = 0) AS n_zero_coverage
FROM meth_calls GROUP BY file_name, loaded_at
