WITH docs AS {{document_words}},
starts AS (SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS start FROM docs),
windows AS (
    SELECT row_no, start, word || ' ' || lead(word) OVER text_order || ' ' || lead(word, 2) OVER text_order AS three
    FROM starts WINDOW text_order AS (PARTITION BY row_no ORDER BY start)),
repeated AS (
    SELECT row_no, start FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row_no, three) > 1),
covered AS (
    SELECT row_no, count(DISTINCT place) AS words
    FROM (SELECT row_no, unnest([start, start + 1, start + 2]) AS place FROM repeated) GROUP BY row_no),
lined AS (
    SELECT *, list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM docs)
SELECT doc_id, len(lined.words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered.words, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined LEFT JOIN covered USING (row_no)
