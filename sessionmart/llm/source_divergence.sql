-- Distances between the sources of a language, and the terms that set each apart (DuckDB).
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), uses AS (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (
    SELECT lang, term, count(*)::HUGEINT AS lang_n FROM uses GROUP BY lang, term HAVING count(DISTINCT doc) >= 30
), counted AS (
    SELECT lang, source, term, count(*)::HUGEINT AS n FROM uses GROUP BY ALL
), filled AS (
    SELECT s.lang, s.source, k.term, coalesce(c.n, 0) AS n, k.lang_n
    FROM sources s JOIN kept k USING (lang) LEFT JOIN counted c USING (lang, source, term)
), shares AS (
    SELECT lang, source, term, n,
           1 + 1000000000 * (n + 5) // (sum(n) OVER g + 5 * count(*) OVER g) AS p,
           1 + 1000000000 * (lang_n + 5) // (sum(lang_n) OVER g + 5 * count(*) OVER g) AS q
    FROM filled WINDOW g AS (PARTITION BY lang, source)
), found AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(d.value, 0) AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN (SELECT x.lang, x.source, y.source AS item, sum(abs(x.p - y.p)) AS value
               FROM shares x JOIN shares y USING (lang, term) GROUP BY ALL) d
        ON d.lang = a.lang AND d.source = a.source AND d.item = b.source
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, encode(item))::INTEGER AS rank
FROM found
QUALIFY part = 'pair' OR rank <= 50
