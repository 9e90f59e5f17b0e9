-- The ten users with most events per project; ties go to the smaller user id.
SELECT project, CAST(rk AS INTEGER) AS rank, user_id, events FROM (
  SELECT project, user_id, count(*) AS events,
         row_number() OVER (PARTITION BY project ORDER BY count(*) DESC, user_id) AS rk
  FROM site_events GROUP BY project, user_id
) WHERE rk <= 10
