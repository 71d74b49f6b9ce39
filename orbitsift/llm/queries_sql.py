"""DuckDB reference implementations of the queries expressible in SQL, for independent checks."""

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WORDS_CTE = f"""words AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '{_WORD_PATTERN}') AS w FROM documents
)"""

REPEATED_PASSAGES = f"""
WITH {_WORDS_CTE},
placed AS (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM words),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS spelled
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER ahead = 50
),
repeated AS (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY spelled)),
removed AS (SELECT DISTINCT doc_id, unnest(range(place, place + 50)) AS place FROM repeated),
kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, len(w) - coalesce(n, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM words LEFT JOIN kept USING (doc_id)
"""

RULE_VERDICTS = f"""
WITH {_WORDS_CTE},
placed AS (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM words),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS spelled
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER ahead = 5
),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n_repeat_words
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, spelled) > 1),
        unnest(range(place, place + 5)) AS under(covered)
    GROUP BY doc_id
),
hosts AS (SELECT *, count(*) OVER (PARTITION BY source) AS host_docs FROM documents),
lines AS (
    SELECT doc_id, source, host_docs, line, regexp_extract_all(line, '{_WORD_PATTERN}') AS w,
        regexp_replace(lower(array_to_string(w, ' ')), '[0-9]+', '0', 'g') AS normalised
    FROM hosts, unnest(string_split(text, chr(10))) AS split(line)
    WHERE len(w) > 0
),
judged AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, normalised)
        > greatest(3, 0.01 * host_docs) AS boilerplate
    FROM lines
),
by_line AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines,
        count(*) FILTER (boilerplate) AS n_lines, sum(len(w)) FILTER (boilerplate) AS n_lost
    FROM judged GROUP BY doc_id
),
measured AS (
    SELECT doc_id, len(w) AS n_words, length(coalesce(array_to_string(w, ''), '')) AS word_chars,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
        coalesce(n_dup_lines, 0) AS n_dup_lines, coalesce(n_repeat_words, 0) AS n_repeat_words,
        coalesce(n_lines, 0) AS n_removed_lines, coalesce(n_lost, 0)::BIGINT AS n_removed_words
    FROM documents JOIN words USING (doc_id)
    LEFT JOIN repeats USING (doc_id) LEFT JOIN by_line USING (doc_id)
)
SELECT *, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT base_failed AND n_words - n_removed_words >= 10 AND 2 * n_removed_words <= n_words AS kept
FROM measured
"""
