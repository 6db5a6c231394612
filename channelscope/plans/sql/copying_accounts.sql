, texts AS (
  SELECT *, trim(regexp_replace(lower(comments), '[\x09-\x0D\x{85}\p{Z}]+', ' ', 'g')) AS text FROM comments
),
judged AS (
  SELECT *, coalesce(length(text) >= 30 AND user_id <> first_value(user_id) OVER (PARTITION BY text ORDER BY "date", comment_id), FALSE) AS copied
  FROM texts
)
SELECT user_id, count(*) AS comments, count(*) FILTER (WHERE copied) AS copies, count(*) FILTER (WHERE copied) / count(*) AS share,
       count(DISTINCT vid_id) FILTER (WHERE copied) AS videos, max("date") FILTER (WHERE copied) AS last_copy_at
FROM judged GROUP BY user_id HAVING count(*) FILTER (WHERE copied) > 0
