WITH ledger AS (
  SELECT id, user_id,
         coalesce(try_strptime(date, '%Y-%m-%d %H:%M:%S'),
                  try_strptime(date, '%Y-%m-%dT%H:%M:%S%z') AT TIME ZONE 'UTC') AS date,
         amount, transaction_type, category, merchant, original_message
  FROM ledger_history
), rows AS (SELECT *, CAST(date AS DATE) AS day FROM ledger WHERE date IS NOT NULL),
expenses AS (SELECT * FROM rows WHERE transaction_type = 'Expense' AND amount IS NOT NULL),
daily AS (SELECT user_id, day, sum(amount) AS amount FROM expenses GROUP BY ALL)
SELECT id, user_id, date, amount, transaction_type, category, merchant, original_message FROM rows
WHERE transaction_type = 'Expense' AND day BETWEEN DATE '2025-01-01' AND DATE '2025-03-31' AND amount >= 100;
