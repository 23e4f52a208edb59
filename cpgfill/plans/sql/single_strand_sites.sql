SELECT source_sample, chr,
       count(*) FILTER (WHERE strand = '+/-') AS n_both,
       count(*) FILTER (WHERE strand = '+') AS n_plus_only,
       count(*) FILTER (WHERE strand = '-') AS n_minus_only,
       count(*) FILTER (WHERE avg IS NULL) AS n_avg_null
FROM collapse_strands GROUP BY ALL
