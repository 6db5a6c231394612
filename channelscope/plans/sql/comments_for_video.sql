,
chosen AS (
  SELECT video FROM videos ORDER BY video_publish_time DESC NULLS LAST, video ASC LIMIT 1
)
SELECT comment_id, user_id, comments, like_count, reply_count, "date",
       row_number() OVER (ORDER BY "date" DESC NULLS LAST, comment_id ASC) AS position
FROM comments WHERE vid_id = (SELECT video FROM chosen)
