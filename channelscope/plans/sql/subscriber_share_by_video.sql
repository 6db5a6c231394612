SELECT video_title, sum(views) AS total_views,
       coalesce(sum(views) FILTER (WHERE is_subscribed), 0) AS subscribed_views,
       CASE WHEN sum(views) = 0 THEN NULL
            ELSE coalesce(sum(views) FILTER (WHERE is_subscribed), 0) / sum(views) END AS subscribed_share
FROM audience GROUP BY video_title
