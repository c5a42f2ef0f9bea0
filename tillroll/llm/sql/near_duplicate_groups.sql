WITH RECURSIVE docs AS (
    SELECT *, list_transform(words, lambda word: translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS folded
    FROM {{document_words}}),
starts AS (SELECT row_no, len(folded) AS n, unnest(folded) AS word, unnest(range(len(folded))) AS start FROM docs),
shingles AS (
    SELECT DISTINCT row_no,
        string_agg(word, ' ') OVER (PARTITION BY row_no ORDER BY start ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM starts QUALIFY start = 0 OR start + 5 <= n),
sized AS (SELECT *, count(*) OVER (PARTITION BY row_no) AS size FROM shingles),
links AS (
    SELECT a.row_no, b.row_no AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.row_no, b.row_no, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
reach(row_no, other) AS (
    SELECT row_no, row_no FROM docs
    UNION SELECT reach.row_no, links.other FROM reach JOIN links ON links.row_no = reach.other)
SELECT doc_id,
    (SELECT count(*) FROM shingles WHERE shingles.row_no = docs.row_no) AS n_shingles,
    (SELECT min(far.doc_id) FROM reach JOIN docs far ON far.row_no = reach.other WHERE reach.row_no = docs.row_no) AS component_id,
    if(len(words) > 0, min(doc_id) OVER (PARTITION BY text), doc_id) AS text_id
FROM docs
