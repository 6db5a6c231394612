SELECT video, video_title, video_publish_time, video_publish_time >= (SELECT cutoff_6_months FROM anchor) AS in_6_months
FROM videos
WHERE video_publish_time >= (SELECT cutoff_12_months FROM anchor)
