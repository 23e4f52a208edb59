, entries AS (
  SELECT chr, start, count(*) AS n_entries,
         coalesce(list_sort(list_distinct(list(reason) FILTER (WHERE reason IS NOT NULL))), []) AS reasons
  FROM excluded_sites GROUP BY chr, start
)
SELECT e.chr, e.start, e.n_entries,
       EXISTS (SELECT 1 FROM cpg_sites s WHERE s.chr = e.chr AND s.start = e.start) AS matches_site,
       lower(e.chr) LIKE 'chr%' AS prefixed, e.reasons
FROM entries e
WHERE NOT EXISTS (SELECT 1 FROM cpg_sites s WHERE s.chr = e.chr AND s.start = e.start) OR e.n_entries > 1
