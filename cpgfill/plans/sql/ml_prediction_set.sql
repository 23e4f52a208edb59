SELECT source_sample, chr, start, methylation, b_dist, f_dist, b_meth, f_meth
FROM missing_sites_ml WHERE avg IS NULL AND b_dist <= 1000 AND f_dist <= 1000
