SELECT source_sample,
  CASE WHEN b_dist IS NULL OR f_dist IS NULL THEN 'one_side_missing'
       WHEN greatest(b_dist, f_dist) <= 100 THEN 'le_100' WHEN greatest(b_dist, f_dist) <= 500 THEN 'le_500'
       WHEN greatest(b_dist, f_dist) <= 1000 THEN 'le_1000' WHEN greatest(b_dist, f_dist) <= 5000 THEN 'le_5000'
       ELSE 'gt_5000' END AS bucket,
  count(*) AS n_gaps
FROM missing_sites_fast WHERE avg IS NULL GROUP BY ALL
