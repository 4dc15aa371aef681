WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), places AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts
), endings AS (
    SELECT doc_id, place, word, lag(word) OVER text || ' ' || word AS pair, lag(word, 2) OVER text AS first_word
    FROM places
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
), ngrams AS (
    SELECT doc_id, place, unnest([0, 1, 2, 3]) AS n, unnest(['', word, pair, first_word || ' ' || pair]) AS ngram
    FROM endings
), own_counts AS (
    SELECT doc_id, ngram, count(*) AS own FROM ngrams GROUP BY ALL
), corpus_counts AS (
    SELECT ngram, sum(own) AS total FROM own_counts GROUP BY ALL
), seen AS (
    SELECT
        doc_id, place,
        max(total - own) FILTER (n = 0) AS c0, max(total - own) FILTER (n = 1) AS c1,
        max(total - own) FILTER (n = 2) AS c2, max(total - own) FILTER (n = 3) AS c3
    FROM ngrams JOIN own_counts USING (doc_id, ngram) JOIN corpus_counts USING (ngram)
    GROUP BY ALL
), scores AS (
    SELECT doc_id, c1 = 0 AS is_unknown, coalesce(c3, c2, c1) = 0 AS backed_off, CASE
        WHEN c3 > 0 THEN c3 / lag(c2) OVER text
        WHEN c2 > 0 THEN c2 / lag(c1) OVER text * 0.4 ^ (least(place, 3) - 2)
        ELSE greatest(c1, 1) / greatest(c0, 1) * 0.4 ^ (least(place, 3) - 1)
    END AS score
    FROM seen
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
)
SELECT
    doc_id,
    count(score) AS n_words,
    coalesce(sum(log10(score)), 0) AS log10_score,
    count(*) FILTER (backed_off) AS n_backed_off,
    count(*) FILTER (is_unknown) AS n_unknown,
    10 ^ (-log10_score / greatest(n_words, 1)) AS perplexity
FROM texts LEFT JOIN scores USING (doc_id)
GROUP BY doc_id
