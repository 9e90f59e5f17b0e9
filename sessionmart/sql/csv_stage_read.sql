-- Staged session lines as text, one per (extract_id, line_no), with their project tag.
SELECT DISTINCT substr(connection_id, 1, 10) AS project, extract_id, line_no,
       user_id, id, active, page_name, last_activity_at, created_at, updated_at
FROM session_extracts
