SELECT external_video_id, arg_max_null(video_title, "date") AS video_title, count(*) AS days,
       coalesce(sum(views), 0) AS views, min("date") AS first_date, max("date") AS last_date
FROM daily WHERE external_video_id NOT IN (SELECT video FROM videos WHERE video IS NOT NULL)
GROUP BY external_video_id
