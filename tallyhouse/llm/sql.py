"""The parts of the results that SQL can state, for DuckDB. The tests compare the two."""

from __future__ import annotations

from tallyhouse.functions.sql import ascii_lower

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_NUMBERED_DOCS_SQL = "SELECT row_number() OVER () AS n, doc_id, coalesce(text, '') AS text FROM documents"

# DuckDB has no CRC-32, so it is computed bit by bit with the reflected polynomial.
_DOC_ID_CRC32 = """xor(4294967295, list_reduce(
    flatten([[ascii(c)::BIGINT, 0, 0, 0, 0, 0, 0, 0] FOR c IN string_split(doc_id::TEXT, '')]),
    lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 3988292384), 4294967295))"""

QUALITY_MEASURES = f"""
    WITH docs AS MATERIALIZED (SELECT *, regexp_extract_all(text, {_WORD_PATTERN}) AS words FROM ({_NUMBERED_DOCS_SQL})),
    words AS (SELECT n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
    windows AS (
        SELECT n, place, list(word) OVER ahead AS phrase FROM words
        WINDOW ahead AS (PARTITION BY n ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)),
    repeated AS (
        FROM windows WHERE len(phrase) = 5 QUALIFY count(*) OVER (PARTITION BY n, phrase) > 1),
    covered AS (SELECT DISTINCT n, place + unnest(range(5)) FROM repeated),
    lines AS (SELECT n, unnest(string_split(text, chr(10))) AS line FROM docs),
    measures AS (
        SELECT doc_id, len(words) AS n_words,
            length(coalesce(array_to_string(words, ''), '')) AS word_chars,
            len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
            (SELECT count(*) - count(DISTINCT line) FROM lines
                WHERE lines.n = docs.n AND regexp_matches(line, {_WORD_PATTERN})) AS n_dup_lines,
            (SELECT count(*) FROM covered WHERE covered.n = docs.n) AS n_repeat_words
        FROM docs)
    SELECT *, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed FROM measures"""

UNIGRAM_SCORES = f"""
    WITH numbered AS MATERIALIZED (
        SELECT *, doc_id IS NOT NULL AND {_DOC_ID_CRC32} % 7 = 2 AS held_out FROM ({_NUMBERED_DOCS_SQL})),
    tokens AS (
        SELECT n, doc_id, held_out,
            unnest(list_append(regexp_extract_all({ascii_lower("text")}, {_WORD_PATTERN}), '')) AS token
        FROM numbered),
    counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
    totals AS (
        SELECT CAST(coalesce(sum(c), 0) AS BIGINT) AS train_tokens, count(*) AS v FROM counts)
    SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, train_tokens,
        sum(log10((coalesce(c, 0) + 1) / (train_tokens + v + 1))) AS base_score
    FROM totals, tokens LEFT JOIN counts USING (token)
    GROUP BY n, doc_id, held_out, train_tokens"""
