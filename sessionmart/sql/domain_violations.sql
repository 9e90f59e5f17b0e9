-- Present staged values that break their column's rule, with the reason.
WITH s AS (SELECT DISTINCT * FROM session_extracts), e AS (SELECT DISTINCT * FROM event_extracts),
vals AS (
  SELECT 'sessions' AS entity, extract_id, line_no, 'user_id' AS column_name, 'int' AS kind, user_id AS v FROM s
  UNION ALL SELECT 'sessions', extract_id, line_no, 'id', 'int', id FROM s
  UNION ALL SELECT 'sessions', extract_id, line_no, 'active', 'bool', active FROM s
  UNION ALL SELECT 'sessions', extract_id, line_no, 'page_name', 'name', page_name FROM s
  UNION ALL SELECT 'sessions', extract_id, line_no, 'last_activity_at', 'ts', last_activity_at FROM s
  UNION ALL SELECT 'sessions', extract_id, line_no, 'created_at', 'ts', created_at FROM s
  UNION ALL SELECT 'sessions', extract_id, line_no, 'updated_at', 'ts', updated_at FROM s
  UNION ALL SELECT 'events', extract_id, line_no, 'user_id', 'int', user_id FROM e
  UNION ALL SELECT 'events', extract_id, line_no, 'id', 'int', id FROM e
  UNION ALL SELECT 'events', extract_id, line_no, 'event_name', 'name', event_name FROM e
  UNION ALL SELECT 'events', extract_id, line_no, 'page_id', 'int', page_id FROM e
  UNION ALL SELECT 'events', extract_id, line_no, 'created_at', 'ts', created_at FROM e
),
r AS (
  SELECT entity, extract_id, line_no, column_name,
    CASE kind
      WHEN 'int' THEN CASE
        WHEN NOT regexp_full_match(v, '-?[0-9]+') THEN 'not_integer'
        WHEN length(ltrim(ltrim(v, '-'), '0')) > 10 THEN 'out_of_range'
        WHEN TRY_CAST(v AS BIGINT) NOT BETWEEN -2147483648 AND 2147483647 THEN 'out_of_range' END
      WHEN 'bool' THEN CASE WHEN lower(trim(v)) NOT IN
        ('true','t','yes','y','on','1','false','f','no','n','off','0') THEN 'not_boolean' END
      WHEN 'name' THEN CASE WHEN length(v) > 50 THEN 'too_long' END
      WHEN 'ts' THEN CASE WHEN NOT regexp_full_match(v,
          '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?')
        OR TRY_CAST(v AS TIMESTAMP) IS NULL THEN 'not_timestamp' END
    END AS reason
  FROM vals WHERE v IS NOT NULL
)
SELECT * FROM r WHERE reason IS NOT NULL
