, flagged AS (
  SELECT site_id, chr, start,
    list_filter([
      CASE WHEN count(*) OVER (PARTITION BY chr, start) > 1 THEN 'duplicate_position' END,
      CASE WHEN "end" <> start + 2 THEN 'width' END,
      CASE WHEN lower(chr) LIKE 'chr%' THEN 'prefixed_chr' END,
      CASE WHEN EXISTS (SELECT 1 FROM cpg_sites o WHERE o.chr = s.chr AND abs(o.start - s.start) = 1) THEN 'overlap' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM cpg_sites s
)
SELECT * FROM flagged WHERE len(reasons) > 0
