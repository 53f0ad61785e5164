WITH judged AS (
    SELECT *,
           trans_id IS NOT NULL
               AND row_number() OVER (PARTITION BY trans_id, account_id, amount, trans_date) > 1
               AS repeated
    FROM account_trans
    WHERE account_id IS NOT NULL
)
SELECT account_id,
       count(*) FILTER (NOT repeated) AS total_transactions,
       (sum(amount) FILTER (NOT repeated))::DECIMAL(28,2) AS total_amount,
       count(*) FILTER (repeated) AS repeats_dropped
FROM judged
GROUP BY account_id
