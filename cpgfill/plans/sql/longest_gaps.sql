, flagged AS (
  SELECT source_sample, chr, start, avg IS NULL AS is_gap,
         sum(CASE WHEN avg IS NOT NULL THEN 1 ELSE 0 END) OVER (PARTITION BY source_sample, chr ORDER BY start) AS grp,
         b_start, f_start
  FROM missing_sites_fast
),
runs AS (
  SELECT source_sample, chr, min(start) AS first_start, count(*) AS n_sites, max(f_start) - max(b_start) AS span
  FROM flagged WHERE is_gap GROUP BY source_sample, chr, grp
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source_sample ORDER BY span DESC, chr, first_start) AS rank
  FROM runs WHERE span IS NOT NULL
)
SELECT source_sample, CAST(rank AS INTEGER) AS rank, chr, first_start, n_sites, span FROM ranked WHERE rank <= 20
