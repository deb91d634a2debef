"""DuckDB SQL equivalents of the word queries."""

TOKENIZE = """
SELECT file_id, line_no, generate_subscripts(words, 1)::INT AS token_no, unnest(words) AS word
FROM (SELECT *, string_split(regexp_replace(line_text, ' +$', ''), ' ') AS words
      FROM note_lines WHERE NOT regexp_full_match(line_text, ' +'))"""

WORD_COUNT = f"SELECT word, count(*) AS n FROM ({TOKENIZE}) GROUP BY word"
