WITH records AS (
    SELECT record_no,
           [CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(',' || csv_text, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
    FROM title_principals
    WHERE csv_text <> ''
)
SELECT fields[4] AS category,
       row_number() OVER (
           PARTITION BY category ORDER BY count(*) DESC, min(record_no)
       )::INT AS rank,
       fields[3] AS person_id,
       count(*) AS credit_count
FROM records
WHERE category NOT IN ('', '\N') AND person_id NOT IN ('', '\N')
GROUP BY category, person_id
QUALIFY rank <= 10
