SELECT account_id,
       count(*)::INT AS total_transactions,
       sum(amount)::DECIMAL(28,2) AS total_amount
FROM account_trans
WHERE account_id IS NOT NULL
GROUP BY account_id
