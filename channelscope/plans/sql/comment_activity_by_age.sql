,
per_day AS (
  SELECT v.video, CAST(CAST(timezone('UTC', c."date") AS DATE) - v.video_publish_time AS INTEGER) AS days_published,
         count(*) AS comments
  FROM comments c JOIN videos v ON c.vid_id = v.video
  WHERE CAST(timezone('UTC', c."date") AS DATE) - v.video_publish_time BETWEEN 0 AND 30
  GROUP BY ALL
)
SELECT video, days_published, comments,
       sum(comments) OVER (PARTITION BY video ORDER BY days_published
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_comments
FROM per_day
