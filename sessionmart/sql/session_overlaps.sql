-- Pairs of one user's sessions in a project whose closed spans intersect.
SELECT a.project, a.user_id, a.id AS id_a, b.id AS id_b,
       greatest(a.created_at, b.created_at) AS overlap_start,
       least(a.updated_at, b.updated_at) AS overlap_end
FROM user_sessions a
JOIN user_sessions b ON a.project = b.project AND a.user_id = b.user_id AND a.id < b.id
WHERE a.created_at <= a.updated_at AND b.created_at <= b.updated_at
  AND a.created_at <= b.updated_at AND b.created_at <= a.updated_at
