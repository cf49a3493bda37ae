"""DuckDB reference queries for corpus results expressible in SQL, written independently with their own constants."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_NORMALISED_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""


def _word_windows_sql(words: str, table: str, key: str, window: int) -> str:
    """Build SQL that returns each word, its position and the list of up to ``window`` words starting there."""
    return f"""
    SELECT *, list(word) OVER (PARTITION BY {key} ORDER BY place ROWS BETWEEN CURRENT ROW AND {window - 1} FOLLOWING)
              AS run
    FROM (SELECT {key}, unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM (SELECT {key}, {words} AS words FROM {table}))"""


BENCHMARK_OVERLAP = f"""
WITH placed AS ({_word_windows_sql(_NORMALISED_WORDS, "documents", "doc_id", 13)}),
item_windows AS (
    SELECT DISTINCT item_id, len(run) AS size, array_to_string(run, ' ') AS passage
    FROM ({_word_windows_sql(_NORMALISED_WORDS, "benchmark", "item_id", 13)}) WHERE len(run) = 13 OR place = 1
),
doc_windows AS (
    SELECT doc_id, place, size, array_to_string(run[:size], ' ') AS passage
    FROM placed JOIN (SELECT DISTINCT size FROM item_windows) ON size <= len(run)
),
hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT CAST(item_id AS VARCHAR))) AS items
    FROM (SELECT doc_id, item_id, unnest(range(place, place + size)) AS hit
          FROM doc_windows JOIN item_windows USING (size, passage))
    GROUP BY doc_id
)
SELECT doc_id, len({_NORMALISED_WORDS}) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items, sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= n_words, false) AS contaminated
FROM documents LEFT JOIN hits USING (doc_id)
"""

REPEATED_PASSAGES = f"""
WITH placed AS ({_word_windows_sql(_WORDS, "documents", "doc_id", 13)}),
repeats AS (
    SELECT doc_id, place FROM placed WHERE len(run) = 13
    QUALIFY doc_id > min(doc_id) OVER (PARTITION BY array_to_string(run, ' '))
),
removed AS (SELECT DISTINCT doc_id, unnest(range(place, place + 13)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len({_WORDS}) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM documents LEFT JOIN kept USING (doc_id)
"""

RULE_VERDICTS = rf"""
WITH placed AS ({_word_windows_sql(_WORDS, "documents", "doc_id", 8)}),
repeats AS (
    SELECT doc_id, place FROM placed WHERE len(run) = 8
    QUALIFY count(*) OVER (PARTITION BY doc_id, array_to_string(run, ' ')) > 1
),
repeated AS (
    SELECT doc_id, count(DISTINCT place) AS covered
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS place FROM repeats) GROUP BY doc_id
),
echoes AS (SELECT doc_id, count(*) AS echoed FROM placed WHERE run[1] = run[2] GROUP BY doc_id),
measured AS (
    SELECT doc_id, len({_WORDS}) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(regexp_extract_all(text, '[\pL\pM]')) AS n_letters,
           len(regexp_extract_all(text, '\p{{Lu}}')) AS n_capitals,
           [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(covered, 0) AS n_repeat_words, coalesce(echoed, 0) AS n_echo_words
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
    LEFT JOIN repeated USING (doc_id) LEFT JOIN echoes USING (doc_id)
),
judged AS (
    SELECT *, CAST(if(n_words < 20, 1, 0) + if(100 * n_repeat_words > 30 * n_words, 2, 0)
                   + if(4 * n_symbols > n_words, 4, 0) + if(2 * n_dup_lines > len(lines), 8, 0)
                   + if(word_chars < 2 * n_words, 16, 0) + if(word_chars > 20 * n_words, 32, 0)
                   + if(2 * n_letters < word_chars, 64, 0) + if(10 * n_capitals > 6 * n_letters, 128, 0)
                   + if(10 * n_echo_words > 3 * n_words, 256, 0) AS BIGINT) AS failed_rules
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       failed_rules % 4 > 0 AS base_failed, failed_rules = 0 AS kept, failed_rules
FROM judged
"""
