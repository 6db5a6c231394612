SELECT video, video_title, video_publish_time,
       row_number() OVER (ORDER BY video_publish_time DESC NULLS LAST, video ASC) AS position
FROM videos
