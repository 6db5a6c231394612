,
named AS (
  SELECT export_id, file_kind,
         CASE file_kind
           WHEN 'video_totals' THEN list_transform(raw_headers, lambda h:
             replace(replace(replace(replace(replace(replace(lower(h), ' (%)', ''), ' ', '_'), '(', 'in_'), ')', ''), '-', '_'), chr(173), ''))
           WHEN 'audience_splits' THEN list_transform(raw_headers, lambda h: replace(lower(h), ' ', '_'))
           WHEN 'daily_performance' THEN list_transform(raw_headers, lambda h: replace(lower(h), ' ', '_'))
           WHEN 'video_comments' THEN list_transform(raw_headers, lambda h: replace(lower(h), 'vidid', 'vid_id'))
         END AS names,
         CASE file_kind
           WHEN 'video_totals' THEN ['video', 'video_title', 'video_publish_time', 'average_view_duration', 'views',
                                     'likes', 'dislikes', 'comments_added', 'shares', 'subscribers_gained',
                                     'subscribers', 'rpm_in_usd', 'average_percentage_viewed', 'impressions',
                                     'impressions_click_through_rate']
           WHEN 'audience_splits' THEN ['video_title', 'country_code', 'is_subscribed', 'views']
           WHEN 'daily_performance' THEN ['date', 'external_video_id', 'video_title', 'views']
           WHEN 'video_comments' THEN ['vid_id']
           ELSE CAST([] AS VARCHAR[])
         END AS required
  FROM export_files
)
SELECT export_id, file_kind,
       list_sort(list_filter(required, lambda r: NOT list_contains(names, r))) AS missing_columns,
       list_filter(names, lambda n: NOT list_contains(required, n)) AS extra_columns,
       len(list_filter(required, lambda r: NOT list_contains(names, r))) = 0 AS valid
FROM named
