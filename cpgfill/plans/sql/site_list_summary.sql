, pos AS (SELECT DISTINCT chr, start FROM cpg_sites),
gaps AS (SELECT chr, start - lag(start) OVER (PARTITION BY chr ORDER BY start) AS gap FROM pos),
gap_stats AS (SELECT chr, count(*) FILTER (WHERE gap > 1000) AS n_gaps_over_1000, max(gap) AS max_gap FROM gaps GROUP BY chr),
counts AS (
  SELECT chr, count(*) AS n_sites,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM excluded_sites e WHERE e.chr = s.chr AND e.start = s.start)) AS n_excluded
  FROM cpg_sites s GROUP BY chr
),
usable_n AS (SELECT chr, count(*) AS n_usable FROM usable_sites GROUP BY chr)
SELECT c.chr, c.n_sites, c.chr IN ('X', 'Y') AS dropped, c.n_excluded, coalesce(u.n_usable, 0) AS n_usable,
       g.n_gaps_over_1000, g.max_gap
FROM counts c JOIN gap_stats g USING (chr) LEFT JOIN usable_n u USING (chr)
