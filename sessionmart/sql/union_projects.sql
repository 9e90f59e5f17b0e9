-- Every staged session row, copies included, with its project tag.
SELECT substr(connection_id, 1, 10) AS project, extract_id, line_no, connection_id, extracted_at,
       user_id, id, active, page_name, last_activity_at, created_at, updated_at
FROM session_extracts
