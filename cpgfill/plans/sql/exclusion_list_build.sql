SELECT s.chr, s.start, list_sort(list(DISTINCT r.kind)) AS reasons
FROM cpg_sites s
JOIN genome_regions r ON regexp_replace(r.chr, 'chr', '', 'i') = s.chr AND r.start < s."end" AND s.start < r."end"
WHERE r.kind IN ('snp', 'repeat', 'blacklist_region', 'low_mappability') AND r."end" > r.start
GROUP BY s.chr, s.start
