-- Daily events and distinct (project, user) visitors per page, with the page's name.
SELECT e.page_id, CAST(e.created_at AS DATE) AS day, any_value(p.name) AS page_name,
       count(*) AS events, count(DISTINCT (e.project, e.user_id)) AS users
FROM site_events e LEFT JOIN site_pages p ON p.id = e.page_id
GROUP BY e.page_id, CAST(e.created_at AS DATE)
