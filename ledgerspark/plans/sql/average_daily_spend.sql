WITH ledger AS (
  SELECT id, user_id,
         coalesce(try_strptime(date, '%Y-%m-%d %H:%M:%S'),
                  try_strptime(date, '%Y-%m-%dT%H:%M:%S%z') AT TIME ZONE 'UTC') AS date,
         amount, transaction_type, category, merchant, original_message
  FROM ledger_history
), rows AS (SELECT *, CAST(date AS DATE) AS day FROM ledger WHERE date IS NOT NULL),
expenses AS (SELECT * FROM rows WHERE transaction_type = 'Expense' AND amount IS NOT NULL),
daily AS (SELECT user_id, day, sum(amount) AS amount FROM expenses GROUP BY ALL)
, b AS (SELECT user_id, max(day) AS last, least(datediff('day', min(day), max(day)) + 1, 14) AS n FROM daily GROUP BY user_id),
w AS (SELECT d.user_id, sum(CASE WHEN b.n - datediff('day', d.day, b.last) >= 1 THEN (b.n - datediff('day', d.day, b.last)) * d.amount ELSE 0 END) AS s_iy, any_value(b.n) AS n
      FROM daily d JOIN b ON d.user_id IS NOT DISTINCT FROM b.user_id GROUP BY d.user_id),
u AS (SELECT DISTINCT user_id FROM rows)
SELECT u.user_id, coalesce(w.s_iy / (w.n * (w.n + 1) / 2.0), 0) AS avg_daily FROM u LEFT JOIN w ON u.user_id IS NOT DISTINCT FROM w.user_id;
