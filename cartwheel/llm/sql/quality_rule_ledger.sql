WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(coalesce(text, ''), chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS passage
    FROM placed
    QUALIFY place + 4 <= n
), repeated AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1), range(5) steps(step)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id,
        len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words,
        len(lines) AS n_lines,
        len(list_distinct(words)) AS n_distinct_words,
        len(list_filter(words, lambda w: NOT regexp_matches(w, '\pL'))) AS n_letterless_words,
        len(list_filter(lines, lambda l: regexp_matches(l, '^[[:space:]]*[-*•‣◦][[:space:]]'))) AS n_bullet_lines,
        len(list_filter(lines, lambda l: regexp_matches(l, '(\.\.\.|…)[[:space:]]*$'))) AS n_ellipsis_lines,
        len(regexp_extract_all(text, '\p{Lu}\p{Lu}+')) AS n_capital_runs
    FROM split LEFT JOIN repeated USING (doc_id)
), judged AS (
    SELECT *,
        (n_words < 10)::BIGINT
        + 2 * (100 * n_repeat_words > 20 * n_words)::BIGINT
        + 4 * (100 * n_symbols > 10 * n_words)::BIGINT
        + 8 * (100 * n_dup_lines > 30 * n_lines AND n_dup_lines > 2)::BIGINT
        + 16 * (word_chars NOT BETWEEN 2 * n_words AND 15 * n_words)::BIGINT
        + 32 * (100 * n_letterless_words > 30 * n_words AND n_letterless_words > 10)::BIGINT
        + 64 * (100 * n_bullet_lines > 90 * n_lines AND n_lines > 2)::BIGINT
        + 128 * (100 * n_ellipsis_lines > 30 * n_lines AND n_lines > 2)::BIGINT
        + 256 * (n_distinct_words * n_distinct_words < 2 * n_words)::BIGINT
        + 512 * (n_words < 50)::BIGINT
        + 1024 * (100 * n_capital_runs > 60 * n_words)::BIGINT AS failures
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    failures % 4 > 0 AS base_failed, failures IN (0, 512) AS kept,
    n_lines, n_distinct_words, n_letterless_words, n_bullet_lines, n_ellipsis_lines, n_capital_runs, failures
FROM judged
