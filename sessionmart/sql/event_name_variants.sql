-- Event names spelled several ways that differ only in case or surrounding spaces.
SELECT lower(trim(event_name)) AS normalized_name, list_sort(list(DISTINCT event_name)) AS spellings,
       count(*) AS events
FROM site_events GROUP BY 1 HAVING count(DISTINCT event_name) > 1
