-- Divergence of each source of a language from the others, and the ten terms that it overuses most.
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source, coalesce(text, '') AS text
    FROM documents
),
words AS (
    SELECT doc, lang, source,
           unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs
),
terms AS (
    SELECT lang, term, count(*) AS total FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 10
),
langs AS (
    SELECT lang, count(term) AS v, coalesce(sum(total), 0) AS n FROM (SELECT DISTINCT lang FROM docs) LEFT JOIN terms USING (lang) GROUP BY lang
),
counts AS (
    SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN terms USING (lang, term) GROUP BY ALL
),
groups AS (
    SELECT lang, source, coalesce(sum(n), 0) AS n
    FROM (SELECT DISTINCT lang, source FROM docs) LEFT JOIN counts USING (lang, source) GROUP BY ALL
),
shares AS (
    SELECT g.lang, g.source, t.term, coalesce(c.n, 0) AS n,
           (1 + 1000000000 * (coalesce(c.n, 0) + 2)::HUGEINT // (g.n + 2 * l.v)::HUGEINT) AS p,
           (1 + 1000000000 * (t.total + 2)::HUGEINT // (l.n + 2 * l.v)::HUGEINT) AS q
    FROM groups g JOIN langs l USING (lang) JOIN terms t USING (lang) LEFT JOIN counts c ON (c.lang, c.source, c.term) = (g.lang, g.source, t.term)
),
sums AS (
    SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL
),
found AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(s.value, 0) AS value
    FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN sums s ON (s.lang, s.source, s.item) = (a.lang, a.source, b.source)
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM found
QUALIFY part = 'pair' OR rank <= 10
