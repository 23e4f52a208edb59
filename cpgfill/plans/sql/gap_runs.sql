, flagged AS (
  SELECT source_sample, chr, start, avg IS NULL AS is_gap,
         sum(CASE WHEN avg IS NOT NULL THEN 1 ELSE 0 END) OVER (PARTITION BY source_sample, chr ORDER BY start) AS grp
  FROM missing_sites_fast
),
runs AS (
  SELECT source_sample, chr, grp, min(start) AS first_start, max(start) AS last_start, count(*) AS n_sites
  FROM flagged WHERE is_gap GROUP BY ALL
),
anchors AS (SELECT source_sample, chr, start FROM missing_sites_fast WHERE avg IS NOT NULL),
gap_runs AS (
  SELECT r.source_sample, r.chr, r.first_start, r.last_start, r.n_sites,
         (SELECT max(a.start) FROM anchors a WHERE a.source_sample = r.source_sample AND a.chr = r.chr AND a.start < r.first_start) AS prev_anchor_start,
         (SELECT min(a.start) FROM anchors a WHERE a.source_sample = r.source_sample AND a.chr = r.chr AND a.start > r.last_start) AS next_anchor_start
  FROM runs r
)
SELECT *, next_anchor_start - prev_anchor_start AS span FROM gap_runs
