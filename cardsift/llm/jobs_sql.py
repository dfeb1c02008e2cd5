"""DuckDB reference queries for the text jobs, computed by definition without hashing, signatures or prefiltering."""

from string import ascii_lowercase, ascii_uppercase

from cardsift.llm.quality import STOP_WORDS

_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_STOP_WORDS = sorted(
    {form for word in STOP_WORDS for form in (word, word.capitalize(), word.upper())}
)

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE split AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_WORD_PATTERN}) AS words FROM documents),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place <= greatest(n - 4, 1)
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS MATERIALIZED (
    SELECT one.doc_id AS a, other.doc_id AS b
    FROM sized one JOIN sized other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 75 * (one.n_shingles + other.n_shingles - count(*))
),
reached(doc_id, target) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reached JOIN links ON target = a
)
SELECT doc_id, n_shingles, min(target) AS component_id, doc_id = min(target) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""

QUALITY_VERDICTS = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD_PATTERN}) AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
    FROM documents
),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
phrases AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS phrase, lag(word) OVER ahead AS previous
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
),
twice AS (
    SELECT doc_id, place FROM phrases WHERE place <= n - 4 QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS repeated
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS covered FROM twice)
    GROUP BY doc_id
),
by_word AS (
    SELECT doc_id, sum(length(word)) AS chars, count_if(word IN {_STOP_WORDS}) AS stops,
        count_if(word = previous) AS echoes
    FROM phrases
    GROUP BY doc_id
),
counts AS (
    SELECT *, len(words) AS n_words, coalesce(chars, 0)::BIGINT AS word_chars, len(lines) AS n_lines,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(repeated, 0) AS n_repeat_words,
        len(regexp_extract_all(body, '\p{{Lu}}')) AS capitals,
        len([line FOR line IN lines IF regexp_matches(line, '^[[:space:]]*[-*•‣◦▪][[:space:]]')]) AS bullets,
        len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[[:space:]]*$')]) AS ellipses
    FROM split LEFT JOIN by_word USING (doc_id) LEFT JOIN repeats USING (doc_id)
),
judged AS (
    SELECT *, [rule FOR rule IN [
        CASE WHEN n_words < 10 THEN 'too_short' END,
        CASE WHEN 100 * n_repeat_words > 20 * n_words THEN 'repeated_phrases' END,
        CASE WHEN word_chars NOT BETWEEN 2 * n_words AND 15 * n_words THEN 'odd_word_length' END,
        CASE WHEN n_words >= 20 AND 100 * n_symbols > 10 * n_words THEN 'symbols' END,
        CASE WHEN 100 * n_symbols > 30 * n_words THEN 'mostly_symbols' END,
        CASE WHEN n_words >= 50 AND 100 * stops < 2 * n_words THEN 'no_stop_words' END,
        CASE WHEN 100 * capitals > 40 * word_chars THEN 'shouting' END,
        CASE WHEN 100 * echoes > 30 * n_words THEN 'stutter' END,
        CASE WHEN n_lines >= 5 AND 100 * n_dup_lines > 40 * n_lines THEN 'repeated_lines' END,
        CASE WHEN n_lines >= 5 AND 100 * bullets > 90 * n_lines THEN 'bullet_list' END,
        CASE WHEN n_lines >= 5 AND 100 * ellipses > 30 * n_lines THEN 'teasers' END
    ] IF rule IS NOT NULL] AS failed_rules
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed, len(failed_rules) = 0 AS kept, failed_rules
FROM judged
"""

BENCHMARK_OVERLAP = f"""
WITH items AS (SELECT item_id, {_ALPHANUMERIC_WORDS_SQL} AS words FROM benchmark),
windows AS (
    SELECT item_id, least(len(words), 10) AS width,
        unnest([words[place:place + 9] FOR place IN generate_series(1, greatest(len(words) - 9, 1))]) AS phrase
    FROM items
    WHERE len(words) > 0
),
split AS (SELECT doc_id, {_ALPHANUMERIC_WORDS_SQL} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
runs AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM placed
),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + width)) AS covered
    FROM runs JOIN windows ON word = phrase[1] AND ahead[1:width] = phrase
),
found AS (
    SELECT doc_id, count(DISTINCT covered) AS n, list_sort(list_distinct(list(item_id::VARCHAR))) AS ids
    FROM hits
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, n IS NOT NULL AS contaminated
FROM split LEFT JOIN found USING (doc_id)
"""
