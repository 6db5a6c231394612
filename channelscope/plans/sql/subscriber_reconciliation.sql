,
per_video AS (
  SELECT external_video_id, sum(user_subscriptions_added) AS added, sum(user_subscriptions_removed) AS removed
  FROM daily GROUP BY 1
)
SELECT v.video, v.subscribers, coalesce(p.added, 0) AS daily_added, coalesce(p.removed, 0) AS daily_removed,
       coalesce(p.added, 0) - coalesce(p.removed, 0) AS daily_net,
       v.subscribers - (coalesce(p.added, 0) - coalesce(p.removed, 0)) AS difference
FROM videos v LEFT JOIN per_video p ON v.video = p.external_video_id
