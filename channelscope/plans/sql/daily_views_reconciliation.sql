,
per_video AS (
  SELECT external_video_id, coalesce(sum(views), 0) AS daily_views, count(*) AS daily_rows FROM daily GROUP BY 1
)
SELECT v.video, v.views AS lifetime_views, coalesce(p.daily_views, 0) AS daily_views,
       coalesce(p.daily_rows, 0) AS daily_rows, v.views - coalesce(p.daily_views, 0) AS difference
FROM videos v LEFT JOIN per_video p ON v.video = p.external_video_id
