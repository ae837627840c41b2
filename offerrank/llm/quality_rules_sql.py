"""DuckDB SQL that evaluates the quality rules on ``documents``. It ranks all values instead of merging sketches."""

QUALITY_RULES_SQL = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS place, doc_id, lang, source, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT place, start, string_agg(word, ' ') OVER onward AS phrase
    FROM (SELECT place, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM split)
    WINDOW onward AS (PARTITION BY place ORDER BY start ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER onward = 8
), repeats AS (
    SELECT place, count(DISTINCT start + shift) AS covered
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY place, phrase) > 1), range(8) AS shifts(shift)
    GROUP BY place
), counts AS (
    SELECT place, doc_id, lang, source, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
           len(lines) AS n_lines, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered, 0) AS n_repeat_words,
           n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
    FROM split LEFT JOIN repeats USING (place)
), signals AS (
    SELECT place, lang, source, unnest([
        {number: 1, rule: 'word_length', slack: 2.0, signal: word_chars / n_words},
        {number: 2, rule: 'symbols', slack: 0.05, signal: n_symbols / n_words},
        {number: 3, rule: 'capitals', slack: 0.15, signal: n_capitals / word_chars},
        {number: 4, rule: 'repeated_lines', slack: 0.35, signal: n_dup_lines / n_lines},
        {number: 5, rule: 'repeated_words', slack: 0.25, signal: n_repeat_words / n_words}
    ], recursive := true)
    FROM counts WHERE NOT base_failed
), rounded AS (
    SELECT *, if(signal < 1e-9, 0, 0.99 * pow(1.01 / 0.99, ceil(ln(signal) / ln(1.01 / 0.99)))) AS level FROM signals
), quartiles AS (
    SELECT *, CASE WHEN count(*) OVER own_group >= 50 THEN quantile_disc(level, [0.25, 0.75]) OVER own_group
                   WHEN count(*) OVER own_language >= 50 THEN quantile_disc(level, [0.25, 0.75]) OVER own_language
                   ELSE quantile_disc(level, [0.25, 0.75]) OVER (PARTITION BY rule) END AS q
    FROM rounded
    WINDOW own_group AS (PARTITION BY rule, lang, source), own_language AS (PARTITION BY rule, lang)
), broken AS (
    SELECT place, list(rule ORDER BY number) AS rules
    FROM (SELECT *, greatest(3 * (q[2] - q[1]), slack) AS margin FROM quartiles)
    WHERE signal > q[2] + margin OR rule = 'word_length' AND signal < q[1] - margin
    GROUP BY place
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND rules IS NULL AS kept, coalesce(rules, []) AS broken_rules
FROM counts LEFT JOIN broken USING (place)
"""
