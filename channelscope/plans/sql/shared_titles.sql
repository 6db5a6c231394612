SELECT video_title, count(*) AS videos, list_sort(list(video)) AS video_ids, max(video_publish_time) AS latest_publish_time
FROM videos WHERE video_title IS NOT NULL GROUP BY video_title HAVING count(*) >= 2
