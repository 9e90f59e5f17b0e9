-- Effects of the document filters A to E in every order, judged document by document (DuckDB).
WITH docs AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
           list_filter(string_split_regex(coalesce(text, ''), '[\x20\x09-\x0D]+'), lambda w: w <> '') AS words
    FROM documents
), judged AS (
    SELECT d.part,
           coalesce(l.quality = 1, false) AS good, coalesce(l.toxic = 1, false) AS toxic,
           [len(words) < 100,
            100 * len(list_distinct(words)) < 80 * len(words),
            100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 10 * length(text),
            regexp_matches(text, '[#$%&*|]'),
            coalesce(d.doc_id > min(d.doc_id) OVER (PARTITION BY text), false)] AS fails
    FROM docs d LEFT JOIN (SELECT doc_id, max(quality) AS quality, max(toxic) AS toxic FROM labels GROUP BY doc_id) l USING (doc_id)
), letters AS (
    SELECT unnest([1, 2, 3, 4, 5]) AS f
), orders AS (
    SELECT [a.f, b.f, c.f, d.f, e.f] AS o
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.f, b.f, c.f, d.f, e.f])) = 5
), steps AS (
    SELECT part, list_transform(o, lambda f: substr('ABCDE', f, 1)).array_to_string('') AS filter_order, step, o[step] AS filter,
           fails[o[step]] AS failing,
           len(list_filter(o[1:step - 1], lambda f: fails[f])) > 0 AS gone,
           len(list_filter(fails, lambda x: x)) = 1 AS once, good, toxic
    FROM judged, orders, letters AS s(step)
), counted AS (
    SELECT part, filter_order, CAST(step AS INTEGER) AS step, filter,
           count(*) FILTER (NOT gone AND NOT failing) AS kept,
           count(*) FILTER (NOT gone AND failing) AS removed,
           count(*) FILTER (gone AND failing) AS redundant,
           count(*) FILTER (failing AND once) AS unique_fails,
           count(*) FILTER (NOT gone AND failing AND good) AS good_lost,
           count(*) FILTER (NOT gone AND failing AND toxic) AS toxic_lost
    FROM steps GROUP BY ALL
)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       CAST(sum(removed) OVER (PARTITION BY part, filter) AS BIGINT) AS shapley
FROM counted
