, weekly AS (
  SELECT external_video_id AS video, CAST(date_trunc('week', "date") AS DATE) AS week, coalesce(sum(views), 0) AS views FROM daily GROUP BY ALL
),
gains AS (
  SELECT w.week, v.video, v.video_title, w.views, coalesce(p.views, 0) AS previous_views, w.views - coalesce(p.views, 0) AS gain
  FROM weekly w JOIN videos v USING (video) LEFT JOIN weekly p ON p.video = w.video AND p.week = w.week - 7
  WHERE w.week - 7 - v.video_publish_time > 30
),
placed AS (SELECT *, row_number() OVER (PARTITION BY week ORDER BY gain DESC, video) AS rank FROM gains WHERE gain > 0)
SELECT week, rank, video, video_title, views, previous_views, gain FROM placed WHERE rank <= 10
