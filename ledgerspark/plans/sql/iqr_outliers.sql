WITH ledger AS (
  SELECT id, user_id,
         coalesce(try_strptime(date, '%Y-%m-%d %H:%M:%S'),
                  try_strptime(date, '%Y-%m-%dT%H:%M:%S%z') AT TIME ZONE 'UTC') AS date,
         amount, transaction_type, category, merchant, original_message
  FROM ledger_history
), rows AS (SELECT *, CAST(date AS DATE) AS day FROM ledger WHERE date IS NOT NULL),
expenses AS (SELECT * FROM rows WHERE transaction_type = 'Expense' AND amount IS NOT NULL),
daily AS (SELECT user_id, day, sum(amount) AS amount FROM expenses GROUP BY ALL)
, g AS (SELECT user_id, category, count(*) AS m, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3 FROM expenses GROUP BY ALL)
SELECT e.id, e.user_id, e.category, e.amount, g.q3 + 1.5 * (g.q3 - g.q1) AS threshold
FROM expenses e JOIN g ON e.user_id IS NOT DISTINCT FROM g.user_id AND e.category = g.category
WHERE g.m >= 4 AND e.amount > greatest(g.q3 + 1.5 * (g.q3 - g.q1), 0);
