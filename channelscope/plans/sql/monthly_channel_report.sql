, counted AS (
  SELECT date_trunc('month', video_publish_time) AS month, 1 AS uploads, 0 AS views, 0 AS young_views, 0 AS net, 0 AS comments
  FROM videos
  UNION ALL
  SELECT date_trunc('month', d."date"), 0, d.views,
         CASE WHEN d."date" - v.video_publish_time BETWEEN 0 AND 30 THEN d.views END,
         d.user_subscriptions_added - d.user_subscriptions_removed, 0
  FROM daily d LEFT JOIN videos v ON v.video = d.external_video_id
  UNION ALL
  SELECT date_trunc('month', CAST(timezone('UTC', "date") AS DATE)), 0, 0, 0, 0, 1 FROM comments
),
months AS (
  SELECT CAST(month AS DATE) AS month, sum(uploads) AS videos_published, coalesce(sum(views), 0) AS views,
         coalesce(sum(young_views), 0) AS first_month_views, coalesce(sum(net), 0) AS net_subscribers, sum(comments) AS comments
  FROM counted GROUP BY ALL
)
SELECT month, videos_published, views, first_month_views, net_subscribers,
       sum(net_subscribers) OVER (ORDER BY month) AS total_net_subscribers, comments
FROM months
