SELECT video_title, is_subscribed, sum(views) AS views FROM audience GROUP BY ALL
