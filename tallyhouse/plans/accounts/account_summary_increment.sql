SELECT account_id,
       count(*) AS total_transactions,
       sum(amount)::DECIMAL(28,2) AS total_amount,
       count(*) FILTER (arrived_at >= TIMESTAMP '2023-06-01') AS added_transactions,
       CASE WHEN min(arrived_at) >= TIMESTAMP '2023-06-01' THEN 'inserted'
            WHEN max(arrived_at) >= TIMESTAMP '2023-06-01' THEN 'updated'
            ELSE 'kept'
       END AS change_kind
FROM account_trans
WHERE account_id IS NOT NULL
GROUP BY account_id
