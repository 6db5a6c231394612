SELECT vid_id, count(*) AS comments, count(DISTINCT user_id) AS commenters, sum(like_count) AS total_likes,
       max("date") AS last_comment_at
FROM comments WHERE vid_id IS NOT NULL GROUP BY vid_id
