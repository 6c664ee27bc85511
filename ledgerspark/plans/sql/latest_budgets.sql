SELECT id, user_id, period, limit_amount, created_at, updated_at FROM stored_budgets
QUALIFY row_number() OVER (PARTITION BY user_id, period ORDER BY id DESC) = 1;
