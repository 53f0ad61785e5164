WITH runs AS (
    SELECT DATE '2023-03-01' + n::INT AS run_date FROM range(122) AS days(n)
), deltas AS (
    SELECT sales_rep_id, run_date, sum(amount) AS amount
    FROM rep_transactions JOIN runs ON transaction_date BETWEEN run_date - 1 AND run_date
    WHERE arrived_at::DATE <= run_date
    GROUP BY sales_rep_id, run_date
)
SELECT sales_rep_id,
       min(run_date) FILTER (amount IS NULL) AS null_since,
       count(*) FILTER (amount IS NULL) AS null_runs,
       coalesce(sum(amount), 0)::DECIMAL(28,2) AS hidden_amount
FROM deltas
WHERE sales_rep_id IN (SELECT id FROM sales_reps WHERE region_id IN (SELECT id FROM sales_regions))
GROUP BY sales_rep_id
HAVING null_runs > 0
