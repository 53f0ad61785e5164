WITH postings AS (
    SELECT *, arrived_at < TIMESTAMP '2023-06-01'
              AND coalesce(trans_date <= DATE '2023-05-31', false) AS is_closed
    FROM account_trans
)
SELECT account_id,
       count(*) FILTER (is_closed) AS carried_transactions,
       (sum(amount) FILTER (is_closed))::DECIMAL(28, 2) AS carried_amount,
       count(*) FILTER (NOT is_closed) AS open_transactions,
       (sum(amount) FILTER (NOT is_closed))::DECIMAL(28, 2) AS open_amount
FROM postings
GROUP BY account_id
