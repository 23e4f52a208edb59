, raw_cur AS (
  SELECT DISTINCT substr(b.file_name, 1, length(b.file_name) - 4) AS source_sample, b.chr AS raw_chr,
         b.start, b."end", b.strand, b.coverage, b.percent_methylated, b.loaded_at
  FROM bed_calls b JOIN latest_delivery l ON b.file_name = l.file_name AND b.loaded_at = l.loaded_at
)
SELECT source_sample, raw_chr, regexp_replace(raw_chr, '(?is)^(.*?)chr', '\1') AS normalised_chr,
       count(*) AS n_calls,
       regexp_replace(raw_chr, '(?is)^(.*?)chr', '\1') IN (SELECT chr FROM cpg_sites) AS on_site_list
FROM raw_cur GROUP BY source_sample, raw_chr
