"""Simple DuckDB SQL reference implementations of selected jobs."""

_WORDS_EXPR = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

# Covers the counts and base rules of ``quality_rules``, but not the certified thresholds.
TEXT_COUNTS_SQL = rf"""
WITH cut AS (
        SELECT doc_id, coalesce(text, '') AS text, {_WORDS_EXPR} AS words,
               list_filter(string_split(coalesce(text, ''), chr(10)),
                           lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
        FROM documents),
    placed AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM cut),
    windows AS (
        SELECT doc_id, place,
               word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS three
        FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)),
    repeated AS (
        SELECT doc_id, place FROM windows WHERE three IS NOT NULL
        QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1),
    covered AS (
        SELECT doc_id, count(DISTINCT place + step) AS n
        FROM repeated, range(3) steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM cut LEFT JOIN covered USING (doc_id)
"""

# Only valid for scripts that separate words with whitespace.
JACCARD_JOIN_SQL = r"""
WITH RECURSIVE
    cut AS (
        SELECT doc_id, regexp_extract_all(lower(text), '[^\s\v\x{85}\p{Z}]+') AS words
        FROM documents),
    placed AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM cut),
    shingles AS (
        SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle FROM placed
        WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
        QUALIFY place = 1 OR count(*) OVER five = 5),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
    links AS (
        SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
        WHERE a.doc_id != b.doc_id GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))),
    reach AS (
        SELECT doc_id, doc_id AS reached FROM documents
        UNION SELECT reach.doc_id, other FROM reach JOIN links ON links.doc_id = reached)
SELECT doc_id, min(reached) AS class_id,
       (SELECT count(*) FROM links WHERE links.doc_id = reach.doc_id) AS n_links
FROM reach GROUP BY doc_id
"""
