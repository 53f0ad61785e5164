SELECT file_name,
       first(file_name) OVER (
           PARTITION BY list(csv_text ORDER BY csv_text) ORDER BY min(line_no)
       ) AS original,
       count(*) AS line_count
FROM visit_lines
GROUP BY file_name
QUALIFY file_name <> original
