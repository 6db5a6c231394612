,
eng AS (
  SELECT a.days_published, d.video_likes_added, d.user_comments_added,
         d.user_subscriptions_added - d.user_subscriptions_removed AS net_subscriptions
  FROM daily d JOIN videos v ON d.external_video_id = v.video
  JOIN (SELECT external_video_id, "date", days_published, in_cohort, in_first_month FROM aged) a
    ON a.external_video_id = d.external_video_id AND a."date" = d."date"
  WHERE a.in_cohort AND a.in_first_month
)
SELECT days_published, quantile_cont(video_likes_added, 0.5) AS median_likes,
       quantile_cont(user_comments_added, 0.5) AS median_comments,
       quantile_cont(net_subscriptions, 0.5) AS median_net_subscriptions
FROM eng GROUP BY days_published
