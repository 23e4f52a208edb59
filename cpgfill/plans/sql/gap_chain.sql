-- The gap-filling chain in plain SQL, one common table expression per stage.
-- Written directly from the definitions (full outer join of the strands, ranked cap,
-- unbucketed windows) as an independent statement of what the Spark jobs compute.
WITH
bed_calls AS (
  SELECT * FROM meth_calls WHERE ends_with(file_name, '.bed')
),
latest_delivery AS (
  SELECT file_name, max(loaded_at) AS loaded_at FROM bed_calls GROUP BY file_name
),
-- section latest_calls
latest_calls AS (
  SELECT DISTINCT
    substr(b.file_name, 1, length(b.file_name) - 4) AS source_sample,
    regexp_replace(b.chr, '(?is)^(.*?)chr', '\1') AS chr,
    b.start, b."end", b.strand, b.coverage, b.percent_methylated, b.loaded_at
  FROM bed_calls b JOIN latest_delivery l ON b.file_name = l.file_name AND b.loaded_at = l.loaded_at
),
-- end latest_calls
plus_calls AS (
  SELECT source_sample, chr, start, "end", max(coverage) AS coverage, max(percent_methylated) AS pct
  FROM latest_calls WHERE strand = '+' GROUP BY source_sample, chr, start, "end"
),
minus_calls AS (
  SELECT source_sample, chr, start, max(coverage) AS coverage, max(percent_methylated) AS pct
  FROM latest_calls WHERE strand = '-' GROUP BY source_sample, chr, start
),
strand_pairs AS (
  SELECT coalesce(p.source_sample, m.source_sample) AS source_sample, coalesce(p.chr, m.chr) AS chr,
         p.start AS p_start, m.start AS m_start,
         coalesce(p.coverage, 0) AS p_cov, coalesce(m.coverage, 0) AS m_cov, p.pct AS p_pct, m.pct AS m_pct,
         p.source_sample IS NOT NULL AS has_p, m.source_sample IS NOT NULL AS has_m
  FROM plus_calls p FULL OUTER JOIN minus_calls m
    ON p.source_sample = m.source_sample AND p.chr = m.chr AND p."end" = m.start
),
collapse_strands AS (
  SELECT source_sample, chr,
         CASE WHEN has_p THEN p_start ELSE m_start - 1 END AS start,
         concat_ws('/', CASE WHEN has_p THEN '+' END, CASE WHEN has_m THEN '-' END) AS strand,
         p_cov + m_cov AS total_coverage,
         CASE WHEN has_p AND has_m THEN (p_cov * p_pct + m_cov * m_pct) / (p_cov + m_cov) END AS avg
  FROM strand_pairs WHERE p_cov + m_cov > 0
),
coverage_ranks AS (
  SELECT source_sample, total_coverage,
         row_number() OVER (PARTITION BY source_sample ORDER BY total_coverage) - 1 AS pos,
         count(*) OVER (PARTITION BY source_sample) AS n
  FROM collapse_strands
),
coverage_caps AS (
  SELECT source_sample, max(n) AS n_sites,
         max(total_coverage) FILTER (WHERE pos = (999 * (n - 1) + 500) // 1000) AS cap,
         max(total_coverage) AS max_coverage
  FROM coverage_ranks GROUP BY source_sample
),
-- section observed_sites
observed_sites AS (
  SELECT c.source_sample, c.chr, c.start, c.strand, c.avg, c.source_sample AS sample, c.total_coverage,
         k.cap, c.total_coverage - k.cap AS over
  FROM collapse_strands c JOIN coverage_caps k ON c.source_sample = k.source_sample
),
-- end observed_sites
usable_sites AS (
  SELECT s.site_id, s.chr, s.start, s."end" FROM cpg_sites s
  WHERE s.chr NOT IN ('X', 'Y')
    AND NOT EXISTS (SELECT 1 FROM excluded_sites e WHERE e.chr = s.chr AND e.start = s.start)
),
samples AS (
  SELECT DISTINCT source_sample FROM latest_calls
),
aligned_sites AS (
  SELECT sm.source_sample, u.chr, u.start, u."end", o.strand, o.avg, o.sample, o.total_coverage, o.over
  FROM samples sm CROSS JOIN usable_sites u
  LEFT JOIN observed_sites o ON o.source_sample = sm.source_sample AND o.chr = u.chr AND o.start = u.start
),
masked_sites AS (
  SELECT source_sample, chr, start, "end", strand,
         CASE WHEN total_coverage < 10 THEN NULL WHEN over >= 0 THEN NULL ELSE avg END AS avg,
         avg AS unmasked, sample, total_coverage, over
  FROM aligned_sites
),
fast_neighbours AS (
  SELECT *,
    last_value(CASE WHEN avg IS NOT NULL THEN start END IGNORE NULLS) OVER back_w AS b_start,
    last_value(avg IGNORE NULLS) OVER back_w AS b_meth,
    first_value(CASE WHEN avg IS NOT NULL THEN start END IGNORE NULLS) OVER fwd_w AS f_start,
    first_value(avg IGNORE NULLS) OVER fwd_w AS f_meth
  FROM masked_sites
  WINDOW back_w AS (PARTITION BY source_sample, chr ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         fwd_w AS (PARTITION BY source_sample, chr ORDER BY start ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
missing_sites_fast AS (
  SELECT source_sample, chr, start, "end", strand, avg, sample, total_coverage, over,
         b_start, f_start, b_meth, f_meth, start - b_start AS b_dist, f_start - start AS f_dist
  FROM fast_neighbours
),
ml_neighbours AS (
  SELECT *,
    last_value(CASE WHEN unmasked IS NOT NULL THEN start END IGNORE NULLS) OVER back_w AS b_start,
    last_value(unmasked IGNORE NULLS) OVER back_w AS b_meth,
    first_value(CASE WHEN unmasked IS NOT NULL THEN start END IGNORE NULLS) OVER fwd_w AS f_start,
    first_value(unmasked IGNORE NULLS) OVER fwd_w AS f_meth
  FROM masked_sites
  WINDOW back_w AS (PARTITION BY source_sample, chr ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         fwd_w AS (PARTITION BY source_sample, chr ORDER BY start ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
missing_sites_ml AS (
  SELECT source_sample, chr, start, "end", strand, avg, unmasked AS methylation, sample, total_coverage, over,
         b_start, f_start, b_meth, f_meth, start - b_start AS b_dist, f_start - start AS f_dist
  FROM ml_neighbours
),
fast_all AS (
  SELECT source_sample, chr, start, "end", strand,
         CASE WHEN avg IS NOT NULL THEN source_sample ELSE 'imputed' END AS sample,
         CASE WHEN avg IS NOT NULL THEN avg
              ELSE (b_meth * f_dist + f_meth * b_dist) / (b_dist + f_dist) END AS methylation,
         total_coverage, b_dist, f_dist
  FROM missing_sites_fast
),
fast_impute_run AS (
  SELECT source_sample, chr, start, "end", strand, sample, methylation, total_coverage
  FROM fast_all WHERE b_dist <= 1000 AND f_dist <= 1000
)
