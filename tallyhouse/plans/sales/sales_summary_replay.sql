WITH runs AS (
    SELECT DATE '2023-03-01' + n::INT AS run_date FROM range(122) AS days(n)
), matched AS (
    SELECT t.*, rep.region_id
    FROM rep_transactions t
    JOIN sales_reps rep ON rep.id = t.sales_rep_id
    JOIN sales_regions region ON region.id = rep.region_id
), deltas AS (
    SELECT sales_rep_id, region_id, count(id) AS transactions, sum(amount) AS amount
    FROM matched JOIN runs ON transaction_date BETWEEN run_date - 1 AND run_date
    WHERE arrived_at::DATE <= run_date
    GROUP BY run_date, sales_rep_id, region_id
)
SELECT sales_rep_id, region_id,
       sum(transactions)::BIGINT AS num_transactions,
       (CASE WHEN count(amount) = count(*) THEN sum(amount) END)::DECIMAL(28,2) AS total_amount
FROM deltas
GROUP BY sales_rep_id, region_id
