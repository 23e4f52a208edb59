, u AS (
  SELECT source_sample, chr, start, strand, percent_methylated AS avg, source_sample AS sample,
         coverage AS total_coverage FROM latest_calls
), u_ranks AS (
  SELECT source_sample, total_coverage,
         row_number() OVER (PARTITION BY source_sample ORDER BY total_coverage) - 1 AS pos,
         count(*) OVER (PARTITION BY source_sample) AS m
  FROM u WHERE total_coverage IS NOT NULL
), u_caps AS (
  SELECT source_sample, max(total_coverage) FILTER (WHERE pos = (999 * (m - 1) + 500) // 1000) AS cap
  FROM u_ranks GROUP BY source_sample
)
SELECT u.*, k.cap, u.total_coverage - k.cap AS over FROM u LEFT JOIN u_caps k USING (source_sample)
