,
per_user AS (
  SELECT vid_id, user_id, count(*) AS comments, sum(like_count) AS likes
  FROM comments WHERE vid_id IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY vid_id ORDER BY comments DESC, likes DESC NULLS LAST, user_id) AS "rank"
  FROM per_user
)
SELECT vid_id, CAST("rank" AS INTEGER) AS "rank", user_id, comments, likes FROM ranked WHERE "rank" <= 10
