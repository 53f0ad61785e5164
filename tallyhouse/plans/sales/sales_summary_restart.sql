WITH runs AS (
    SELECT DATE '2023-04-28' + n::INT AS run_date FROM range(3) AS days(n)
), matched AS (
    SELECT t.*, rep.region_id
    FROM rep_transactions t
    JOIN sales_reps rep ON rep.id = t.sales_rep_id
    JOIN sales_regions region ON region.id = rep.region_id
), deltas AS (
    SELECT run_date, sales_rep_id, region_id, count(id) AS transactions, sum(amount) AS amount
    FROM matched JOIN runs ON transaction_date BETWEEN run_date - 1 AND run_date
    GROUP BY run_date, sales_rep_id, region_id
)
SELECT runs.run_date, sales_rep_id, region_id,
       sum(transactions)::BIGINT AS num_transactions,
       (CASE WHEN count(amount) = count(*) THEN sum(amount) END)::DECIMAL(28,2) AS total_amount
FROM runs JOIN deltas ON deltas.run_date <= runs.run_date
GROUP BY runs.run_date, sales_rep_id, region_id
