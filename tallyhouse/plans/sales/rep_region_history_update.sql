WITH directory AS (
    SELECT id AS sales_rep_id, min(region_id) AS region_id
    FROM sales_reps
    WHERE id IS NOT NULL AND region_id IS NOT NULL
    GROUP BY id
), in_force AS (
    FROM rep_region_history
    WHERE sales_rep_id IS NOT NULL
      AND coalesce(valid_from <= DATE '2023-07-01', true)
      AND coalesce(valid_to >= DATE '2023-07-01', true)
), closed AS (
    FROM in_force ANTI JOIN directory USING (sales_rep_id, region_id)
)
SELECT assignment_id AS source_assignment_id, sales_rep_id, region_id, valid_from, valid_to,
       'kept' AS change_kind
FROM rep_region_history ANTI JOIN closed USING (assignment_id)
UNION ALL
SELECT assignment_id, sales_rep_id, region_id, valid_from, DATE '2023-06-30', 'closed' FROM closed
UNION ALL
SELECT NULL, sales_rep_id, region_id, DATE '2023-07-01', NULL, 'opened'
FROM directory ANTI JOIN in_force USING (sales_rep_id, region_id)
