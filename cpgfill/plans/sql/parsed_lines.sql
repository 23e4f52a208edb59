-- Raw lines judged and parsed; used by the raw-text statements.
, first_line AS (SELECT file_name, min(line_no) AS line_no FROM bed_lines GROUP BY file_name),
body AS (
  SELECT b.file_name, b.line_no, b.line, regexp_replace(b.line, '\r$', '') AS txt
  FROM bed_lines b ANTI JOIN first_line f ON b.file_name = f.file_name AND b.line_no = f.line_no
),
split_lines AS (SELECT *, string_split(txt, chr(9)) AS f FROM body),
judged AS (
  SELECT *, CASE WHEN length(txt) = 0 THEN 'empty' WHEN starts_with(txt, '#') THEN 'comment'
                 WHEN len(f) < 11 THEN 'too_few_fields'
                 WHEN NOT (regexp_matches(f[2], '^[0-9]+$') AND regexp_matches(f[3], '^[0-9]+$')
                           AND regexp_matches(f[10], '^[0-9]+$')
                           AND regexp_matches(f[11], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')) THEN 'bad_number'
            END AS reason
  FROM split_lines
),
parsed AS (
  SELECT CASE WHEN ends_with(file_name, '.bed') THEN substr(file_name, 1, length(file_name) - 4) ELSE file_name END AS source_sample,
         line_no, regexp_replace(f[1], '(?is)^(.*?)chr', '\1') AS chr,
         CAST(f[2] AS BIGINT) AS start, CAST(f[3] AS BIGINT) AS "end", f[6] AS strand,
         CAST(f[10] AS BIGINT) AS coverage, CAST(f[11] AS DOUBLE) AS percent_methylated
  FROM judged WHERE reason IS NULL
)
