, limits AS (SELECT unnest([100, 250, 500, 1000, 2000, 5000]) AS max_distance)
SELECT g.source_sample, CAST(l.max_distance AS INTEGER) AS max_distance,
       count(*) FILTER (WHERE g.avg IS NULL) AS n_gaps,
       count(*) FILTER (WHERE g.avg IS NULL AND g.b_dist <= l.max_distance AND g.f_dist <= l.max_distance) AS n_fillable,
       CASE WHEN count(*) FILTER (WHERE g.avg IS NULL) = 0 THEN NULL ELSE
         count(*) FILTER (WHERE g.avg IS NULL AND g.b_dist <= l.max_distance AND g.f_dist <= l.max_distance)
         / count(*) FILTER (WHERE g.avg IS NULL) END AS share_fillable
FROM missing_sites_fast g CROSS JOIN limits l GROUP BY g.source_sample, l.max_distance
