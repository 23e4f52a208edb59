, numbered AS (
  SELECT line_no, line, starts_with(line, '>') AS header,
         count(*) FILTER (starts_with(line, '>')) OVER (ORDER BY line_no) AS seq
  FROM assembly_lines
), sequences AS (
  SELECT seq, regexp_replace(regexp_extract(max(line) FILTER (header), '^>([^ \t\r]*)', 1), 'chr', '', 'i') AS chr,
         upper(string_agg(regexp_replace(line, '[ \t\r]', '', 'g'), '' ORDER BY line_no) FILTER (NOT header)) AS bases
  FROM numbered WHERE seq > 0 GROUP BY seq
), cut AS (
  SELECT seq, chr, string_split(bases, 'CG') AS parts FROM sequences
), pieces AS (
  SELECT seq, chr, unnest(parts) AS part, generate_subscripts(parts, 1) AS i, len(parts) AS k FROM cut
), ends AS (
  SELECT chr, i, k, CAST(sum(length(part) + 2) OVER (PARTITION BY seq ORDER BY i) AS BIGINT) AS "end" FROM pieces
)
SELECT DISTINCT chr, "end" - 2 AS start, "end" FROM ends WHERE i < k
