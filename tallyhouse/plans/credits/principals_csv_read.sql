WITH records AS (
    SELECT record_no,
           [CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(',' || csv_text, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
    FROM title_principals
    WHERE csv_text <> ''
)
SELECT record_no,
       fields[1] AS title_id, fields[2] AS ordering, fields[3] AS person_id,
       fields[4] AS category, fields[5] AS job, fields[6] AS characters,
       greatest(len(fields) - 6, 0)::INT AS extra_fields
FROM records
