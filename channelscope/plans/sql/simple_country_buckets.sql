SELECT video_title, is_subscribed,
       CASE WHEN country_code = 'US' THEN 'USA' WHEN country_code = 'IN' THEN 'India' ELSE 'Other' END AS bucket,
       sum(views) AS views
FROM audience GROUP BY ALL
