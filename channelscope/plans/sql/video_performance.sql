SELECT 'https://i.ytimg.com/vi/' || video || '/hqdefault.jpg' AS thumbnail, video_title, video_publish_time,
       impressions, impressions_click_through_rate, average_percentage_viewed, average_duration_in_sec, views, likes,
       dislikes, comments_added, shares, subscribers_gained, engagement_ratio, views_per_sub_gained
FROM videos
