WITH ledger AS (
  SELECT id, user_id,
         coalesce(try_strptime(date, '%Y-%m-%d %H:%M:%S'),
                  try_strptime(date, '%Y-%m-%dT%H:%M:%S%z') AT TIME ZONE 'UTC') AS date,
         amount, transaction_type, category, merchant, original_message
  FROM ledger_history
), rows AS (SELECT *, CAST(date AS DATE) AS day FROM ledger WHERE date IS NOT NULL),
expenses AS (SELECT * FROM rows WHERE transaction_type = 'Expense' AND amount IS NOT NULL),
daily AS (SELECT user_id, day, sum(amount) AS amount FROM expenses GROUP BY ALL)
, s AS (SELECT user_id, avg(amount) AS mean, stddev_pop(amount) AS sd FROM expenses GROUP BY user_id)
SELECT e.id, e.user_id, e.amount, (e.amount - s.mean) / s.sd AS z_score, s.mean + 2.5 * s.sd AS threshold
FROM expenses e JOIN s ON e.user_id IS NOT DISTINCT FROM s.user_id
WHERE s.sd > 0 AND (e.amount - s.mean) / s.sd > 2.5;
