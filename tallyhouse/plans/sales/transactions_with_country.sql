WITH placements AS (
    SELECT rep.id, rep.name AS rep_name, rep.region_id, region.name AS country
    FROM sales_reps rep JOIN sales_regions region ON region.id = rep.region_id
    QUALIFY row_number() OVER (
        PARTITION BY rep.id ORDER BY rep.region_id, rep.name NULLS LAST, region.name NULLS LAST
    ) = 1
)
SELECT t.id, sales_rep_id, amount, transaction_date, rep_name, region_id, country
FROM rep_transactions t LEFT JOIN placements ON placements.id = sales_rep_id
