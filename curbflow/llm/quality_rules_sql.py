"""DuckDB statement that takes the ledger's measurements by grouping, to check the array expressions."""

QUALITY_LEDGER = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS place, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
placed AS (SELECT place, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM docs),
phrases AS (
    SELECT place, i, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS phrase
    FROM placed WINDOW w AS (PARTITION BY place ORDER BY i)),
repeats AS (FROM phrases WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY place, phrase) > 1),
covered AS (
    SELECT place, count(DISTINCT j) AS repeated
    FROM (SELECT place, unnest([i, i + 1, i + 2]) AS j FROM repeats) GROUP BY place),
measured AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
        len(lines) AS n_lines, len(regexp_extract_all(body, '\p{L}')) AS n_letters,
        len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals
    FROM docs LEFT JOIN covered USING (place)),
ledger AS (
    SELECT *, (n_words < 50)::BIGINT + 2 * (100 * n_repeat_words > 50 * n_words)::INT
        + 4 * (100 * n_symbols > 25 * n_words)::INT
        + 8 * (word_chars NOT BETWEEN 2 * n_words AND 15 * n_words)::INT
        + 16 * (100 * n_capitals > 60 * n_letters)::INT + 32 * (100 * n_letters < 50 * word_chars)::INT
        + 64 * (100 * n_dup_lines > 60 * n_lines)::INT + 128 * (100 * n_dup_lines > 30 * n_lines)::INT
        + 256 * (100 * n_symbols > 10 * n_words)::INT + 512 * (n_words > 100000)::INT AS fail_bits
    FROM measured)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, fail_bits & 3 <> 0 AS base_failed,
    fail_bits & 63 = 0 AND bit_count(fail_bits & (64 + 256 + 512)) <= 1 AS kept, fail_bits,
    'standard-1' AS policy
FROM ledger
"""
