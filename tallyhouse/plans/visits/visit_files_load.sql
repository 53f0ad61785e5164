WITH split AS (
    SELECT line_no, file_name,
           [nullif(trim(CASE WHEN f LIKE '"%"' THEN f[2:-2] ELSE f END, ' '), '')
            FOR f IN string_split(csv_text, ',')] AS f
    FROM visit_lines
), typed AS (
    SELECT *,
           TRY_CAST(regexp_extract(f[1], '^[+-]?[0-9]+$') AS BIGINT) AS visit_id,
           TRY_CAST(regexp_extract(f[2], '^[+-]?[0-9]+$') AS BIGINT) AS store_id,
           CASE WHEN f[3] >= '0001'
                THEN TRY_CAST(regexp_extract(f[3], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE)
           END AS visit_date,
           TRY_CAST(regexp_extract(f[4], '^[+-]?[0-9]+$') AS INT) AS visitor_count
    FROM split
), judged AS (
    SELECT *,
           len(f) = 4 AND visit_id IS NOT NULL
               AND (f[2] IS NULL OR store_id IS NOT NULL)
               AND (f[3] IS NULL OR visit_date IS NOT NULL)
               AND (f[4] IS NULL OR visitor_count IS NOT NULL) AS fits
    FROM typed
)
SELECT file_name,
       count(*) AS line_count,
       count(*) FILTER (NOT fits) AS bad_lines,
       min(line_no) FILTER (NOT fits) AS first_bad_line_no,
       bool_and(fits) AS loaded,
       coalesce(CASE WHEN loaded THEN sum(visitor_count) END, 0)::BIGINT AS visitors_loaded
FROM judged
GROUP BY file_name
