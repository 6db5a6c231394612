, active AS (SELECT DISTINCT user_id, CAST(date_trunc('month', "date") AS DATE) AS month FROM comments),
firsts AS (SELECT user_id, min(month) AS first_month FROM active GROUP BY user_id),
cohorts AS (SELECT first_month, count(*) AS commenters FROM firsts GROUP BY first_month),
grid AS (
  SELECT *, unnest(range(0, date_diff('month', first_month, (SELECT max(month) FROM active)) + 1)) AS months_later FROM cohorts
),
returned AS (
  SELECT first_month, date_diff('month', first_month, month) AS months_later, count(*) AS active
  FROM active JOIN firsts USING (user_id) GROUP BY ALL
)
SELECT first_month, months_later, commenters, coalesce(active, 0) AS active, coalesce(active, 0) / commenters AS share
FROM grid LEFT JOIN returned USING (first_month, months_later)
