SELECT source_sample,
       CAST(CASE WHEN avg < 0 THEN -1 WHEN avg > 100 THEN 10 WHEN avg = 100 THEN 9 ELSE floor(avg / 10) END AS INTEGER) AS bin,
       count(*) AS n_sites
FROM missing_sites_fast WHERE avg IS NOT NULL GROUP BY ALL
