WITH records AS (
    SELECT record_no,
           [CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(',' || csv_text, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
    FROM title_principals
    WHERE csv_text <> ''
)
SELECT fields[4] AS category, count(*) AS record_count, min(record_no) AS first_record_no
FROM records
GROUP BY category
