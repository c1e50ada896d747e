"""Unoptimised DuckDB reference SQL that defines the expected results of some queries over a ``documents`` table."""

LINE_DEDUP_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(ifnull(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS line_key
    FROM lines
), judged AS (
    SELECT *, length(line_key) >= 40 AND count(DISTINCT doc_id) OVER same >= 5 AND doc_id < max(doc_id) OVER same
        AS dropped
    FROM keyed
    WINDOW same AS (PARTITION BY line_key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(ifnull(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
"""

QUALITY_RULES_SQL = r"""
WITH texts AS (
    SELECT doc_id, ifnull(text, '') AS body, regexp_extract_all(body, '[^ \x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^ \x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place, word = lag(word) OVER in_order AS stutters,
        list(word) OVER (in_order ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW in_order AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(*) FILTER (covered) AS repeat_words, count(*) FILTER (stutters) AS n_stutters
    FROM (
        SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS covered
        FROM (SELECT *, len(phrase) = 5 AND count(*) OVER (PARTITION BY doc_id, phrase) > 1 AS repeated FROM windows)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[ \x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    ifnull(repeat_words, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT base_failed
        AND n_dup_lines <= 0.4 * len(lines)
        AND n_stutters <= 0.3 * n_words
        AND n_symbols <= greatest(2, 0.1 * n_words)
        AND len([word FOR word IN words IF regexp_full_match(word, '[[:punct:]]+')]) <= 0.3 * n_words
        AND len(regexp_extract_all(body, '[A-Z]')) <= 0.4 * word_chars
        AND word_chars BETWEEN 2 * n_words AND 20 * n_words AS kept
FROM texts LEFT JOIN repeats USING (doc_id)
"""
