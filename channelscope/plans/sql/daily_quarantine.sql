SELECT export_id, external_video_id, video_title, "date" AS raw_date, views FROM daily_typed WHERE parsed_date IS NULL
