-- Staged event lines whose integer page id is not in the page table.
WITH l AS (SELECT DISTINCT extract_id, line_no, page_id FROM event_extracts),
k AS (
  SELECT extract_id, line_no, CAST(page_id AS BIGINT) AS page_id FROM l
  WHERE regexp_full_match(page_id, '-?[0-9]+') AND length(ltrim(ltrim(page_id, '-'), '0')) <= 10
    AND TRY_CAST(page_id AS BIGINT) BETWEEN -2147483648 AND 2147483647
)
SELECT * FROM k WHERE NOT EXISTS (SELECT 1 FROM site_pages p WHERE p.id = k.page_id)
