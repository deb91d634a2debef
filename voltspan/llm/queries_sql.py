"""DuckDB queries for the reports that can be expressed in SQL. Input tables must have unique ids."""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_TERMS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"


def _word_window_ctes(words: str, length: int) -> str:
    """Build the ``split``, ``word`` and ``windowed`` CTEs. Incomplete trailing windows have a null ``phrase``."""
    return f"""
split AS (SELECT doc_id, {words} AS words FROM documents),
word AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windowed AS (
    SELECT *, CASE WHEN count(*) OVER ahead = {length} THEN string_agg(word, ' ') OVER ahead END AS phrase
    FROM word
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {length - 1} FOLLOWING))"""


CONTAMINATION_REPORT = f"""
WITH split AS (SELECT doc_id, {_TERMS} AS words FROM documents),
item AS (SELECT item_id, {_TERMS} AS words, least(len(words), 13) AS size FROM benchmark WHERE len(words) > 0),
wanted AS (
    SELECT item_id, size, unnest([words[i:i + size - 1] for i in range(1, len(words) - size + 2)]) AS phrase
    FROM item),
word AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
ahead AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM word),
hit AS (
    SELECT doc_id, item_id::varchar AS item, unnest(range(place, place + size)) AS place
    FROM ahead JOIN wanted ON word = phrase[1] AND words[:size] = phrase),
total AS (
    SELECT doc_id, count(DISTINCT place) AS hits, count(DISTINCT item) AS items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hit GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(hits, 0) AS n_hit, coalesce(items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN total USING (doc_id)"""

REPEATED_PASSAGE_REPORT = f"""
WITH {_word_window_ctes(_WORDS, 13)},
judged AS (SELECT *, phrase IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY phrase) AS later FROM windowed),
covered AS (SELECT *, bool_or(later) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""

SHARED_LINE_REPORT = f"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines, string_split({_LOWERED}, chr(10)) AS lowered
    FROM documents),
line AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place,
        trim(unnest(lowered), ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS form
    FROM split),
shared AS (
    SELECT form, max(doc_id) AS keeper FROM line WHERE length(form) >= 40
    GROUP BY form HAVING count(DISTINCT doc_id) >= 5),
judged AS (SELECT *, coalesce(doc_id != keeper, false) AS gone FROM line LEFT JOIN shared USING (form))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (gone) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM judged GROUP BY doc_id"""
