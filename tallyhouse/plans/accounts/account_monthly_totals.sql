SELECT account_id, date_trunc('month', trans_date)::DATE AS month_start,
       count(*) AS total_transactions,
       coalesce(sum(amount) FILTER (amount > 0), 0)::DECIMAL(28,2) AS credits,
       coalesce(sum(amount) FILTER (amount < 0), 0)::DECIMAL(28,2) AS debits,
       sum(coalesce(sum(amount), 0)) OVER (
           PARTITION BY account_id ORDER BY month_start
       )::DECIMAL(28,2) AS running_total
FROM account_trans
WHERE account_id IS NOT NULL AND trans_date IS NOT NULL
GROUP BY account_id, month_start
