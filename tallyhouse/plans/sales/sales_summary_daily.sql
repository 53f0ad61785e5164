WITH windows(first_day, last_day) AS (
    VALUES (DATE '-infinity', DATE '2023-04-27'),
           (DATE '2023-04-27', DATE '2023-04-28'),
           (DATE '2023-04-28', DATE '2023-04-29'),
           (DATE '2023-04-29', DATE '2023-04-30')
), matched AS (
    SELECT t.*, rep.region_id
    FROM rep_transactions t
    JOIN sales_reps rep ON rep.id = t.sales_rep_id
    JOIN sales_regions region ON region.id = rep.region_id
), deltas AS (
    SELECT sales_rep_id, region_id, count(id) AS transactions, sum(amount) AS amount
    FROM matched JOIN windows ON transaction_date BETWEEN first_day AND last_day
    GROUP BY last_day, sales_rep_id, region_id
)
SELECT sales_rep_id, region_id,
       sum(transactions)::BIGINT AS num_transactions,
       (CASE WHEN count(amount) = count(*) THEN sum(amount) END)::DECIMAL(28,2) AS total_amount
FROM deltas
GROUP BY sales_rep_id, region_id
