SELECT video, metric, value FROM (SELECT video, unnest(['views','likes','subscribers','shares','comments_added','rpm_in_usd','average_percentage_viewed','average_duration_in_sec','engagement_ratio','views_per_sub_gained']) AS metric, unnest([CAST(views AS DOUBLE), CAST(likes AS DOUBLE), CAST(subscribers AS DOUBLE), CAST(shares AS DOUBLE), CAST(comments_added AS DOUBLE), CAST(rpm_in_usd AS DOUBLE), CAST(average_percentage_viewed AS DOUBLE), CAST(average_duration_in_sec AS DOUBLE), CAST(engagement_ratio AS DOUBLE), CAST(views_per_sub_gained AS DOUBLE)]) AS value FROM videos)
