, cur_rows AS (
  SELECT substr(b.file_name, 1, length(b.file_name) - 4) AS source_sample,
         regexp_replace(b.chr, '(?is)^(.*?)chr', '\1') AS chr, b.start, b.strand, b.coverage, b.percent_methylated
  FROM bed_calls b JOIN latest_delivery l ON b.file_name = l.file_name AND b.loaded_at = l.loaded_at
), per_pos AS (
  SELECT source_sample, chr, start, strand, count(*) AS n,
         count(DISTINCT (coverage, percent_methylated)) AS n_values
  FROM cur_rows GROUP BY ALL
)
SELECT source_sample, count(*) AS n_positions_repeated, sum(n - 1) AS n_extra_rows,
       count(*) FILTER (WHERE n_values > 1) AS n_conflicting
FROM per_pos WHERE n > 1 GROUP BY source_sample
