WITH ledger AS (
  SELECT id, user_id,
         coalesce(try_strptime(date, '%Y-%m-%d %H:%M:%S'),
                  try_strptime(date, '%Y-%m-%dT%H:%M:%S%z') AT TIME ZONE 'UTC') AS date,
         amount, transaction_type, category, merchant, original_message
  FROM ledger_history
), rows AS (SELECT *, CAST(date AS DATE) AS day FROM ledger WHERE date IS NOT NULL),
expenses AS (SELECT * FROM rows WHERE transaction_type = 'Expense' AND amount IS NOT NULL),
daily AS (SELECT user_id, day, sum(amount) AS amount FROM expenses GROUP BY ALL)
, m AS (SELECT *, coalesce(category = 'Food' AND transaction_type = 'Expense' AND regexp_matches(merchant, 'cafe', 'i'), false) AS hit FROM rows)
SELECT user_id, count(*) FILTER (WHERE hit) AS matching_rows, count(*) AS all_rows,
       coalesce(sum(amount) FILTER (WHERE hit AND transaction_type = 'Expense'), 0) AS expense_sum,
       coalesce(sum(amount) FILTER (WHERE hit AND transaction_type = 'Income'), 0) AS income_sum
FROM m GROUP BY user_id;
