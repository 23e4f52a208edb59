, classified AS (
  SELECT c.*,
    CASE WHEN NOT EXISTS (SELECT 1 FROM cpg_sites s WHERE s.chr = c.chr AND s.start = c.start) THEN 'not_listed'
         WHEN c.chr IN ('X', 'Y') THEN 'x_or_y'
         WHEN EXISTS (SELECT 1 FROM excluded_sites e WHERE e.chr = c.chr AND e.start = c.start) THEN 'excluded'
    END AS reason
  FROM collapse_strands c
)
SELECT source_sample, chr, reason, count(*) AS n_sites,
       count(*) FILTER (WHERE avg IS NOT NULL AND total_coverage >= 10) AS n_anchor_like
FROM classified WHERE reason IS NOT NULL GROUP BY ALL
