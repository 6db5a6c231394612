,
files AS (SELECT export_id, extracted_at FROM export_files WHERE file_kind = 'daily_performance')
SELECT f.export_id, f.extracted_at, count(d.export_id) AS "rows",
       count(d.export_id) FILTER (WHERE CAST(timezone('UTC', f.extracted_at) AS DATE) - d."date" > 30) AS late_rows,
       min(d."date") AS oldest_date
FROM files f LEFT JOIN daily_parsed d ON d.export_id = f.export_id
GROUP BY f.export_id, f.extracted_at
