,
headers AS (
  SELECT export_id, file_kind, unnest(raw_headers) AS raw_header, unnest(range(1, len(raw_headers) + 1)) AS pos
  FROM export_files
),
named AS (
  SELECT *,
         CASE file_kind
           WHEN 'video_totals' THEN
             replace(replace(replace(replace(replace(replace(lower(raw_header), ' (%)', ''), ' ', '_'), '(', 'in_'), ')', ''), '-', '_'), chr(173), '')
           WHEN 'audience_splits' THEN replace(lower(raw_header), ' ', '_')
           WHEN 'daily_performance' THEN replace(lower(raw_header), ' ', '_')
           WHEN 'video_comments' THEN replace(lower(raw_header), 'vidid', 'vid_id')
         END AS column_name
  FROM headers
),
spelled AS (
  SELECT *, string_split(replace(column_name, '_', ' '), '') AS chars FROM named
),
titled AS (
  SELECT *,
         array_to_string(list_transform(chars, lambda c, i:
           CASE WHEN regexp_full_match(c, '\p{L}') AND (i = 1 OR NOT regexp_full_match(chars[i - 1], '\p{L}'))
                THEN upper(c) ELSE lower(c) END), '') AS title
  FROM spelled
)
SELECT export_id, CAST(pos AS INTEGER) AS position, raw_header, column_name,
       replace(replace(replace(replace(replace(title, 'Usd', 'USD'), 'Percentage', '%'), 'Average', 'Avg.'), ' Added', ''),
               'Click Through Rate', 'CTR') AS display_label
FROM titled
