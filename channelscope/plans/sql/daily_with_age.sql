SELECT external_video_id, "date", views, video_publish_time, days_published, in_cohort, in_first_month FROM aged
