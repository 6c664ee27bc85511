WITH latest AS (
  SELECT * FROM stored_budgets QUALIFY row_number() OVER (PARTITION BY user_id, period ORDER BY id DESC) = 1
), users AS (
  SELECT user_id FROM ledger_history WHERE user_id IS NOT NULL UNION SELECT user_id FROM stored_budgets WHERE user_id IS NOT NULL
)
SELECT u.user_id,
       coalesce(max(limit_amount) FILTER (WHERE period = 'daily'), 0) AS daily_limit,
       coalesce(max(limit_amount) FILTER (WHERE period = 'weekly'), 0) AS weekly_limit,
       coalesce(max(limit_amount) FILTER (WHERE period = 'monthly'), 0) AS monthly_limit
FROM users u LEFT JOIN latest l ON u.user_id = l.user_id GROUP BY u.user_id;
