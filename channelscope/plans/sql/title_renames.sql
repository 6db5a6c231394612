SELECT v.video, v.video_title AS current_title, d.video_title AS other_title, count(*) AS days,
       min(d."date") AS first_date, max(d."date") AS last_date
FROM daily d JOIN videos v ON d.external_video_id = v.video
WHERE d.video_title IS DISTINCT FROM v.video_title
GROUP BY ALL
