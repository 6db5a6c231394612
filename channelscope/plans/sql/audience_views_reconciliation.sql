,
per_video AS (
  SELECT external_video_id, sum(views) AS audience_views, sum(views) FILTER (WHERE is_subscribed) AS subscribed_views,
         count(*) AS audience_rows
  FROM audience GROUP BY 1
)
SELECT v.video, v.views AS lifetime_views, coalesce(p.audience_views, 0) AS audience_views,
       coalesce(p.subscribed_views, 0) AS subscribed_views, coalesce(p.audience_rows, 0) AS audience_rows,
       v.views - coalesce(p.audience_views, 0) AS difference
FROM videos v LEFT JOIN per_video p ON v.video = p.external_video_id
