"""Brute-force DuckDB SQL reference implementations, used to validate the corpus queries independently of Spark."""

from string import ascii_lowercase, ascii_uppercase

# The last two arguments of a ``translate`` call that lowercases only A to Z.
ASCII_CASES = f"'{ascii_uppercase}', '{ascii_lowercase}'"

# Connected component and link count for each row of ``items`` (id). ``links`` (a, b) must include both directions.
_COMPONENTS_SQL = """
reached(id, other) AS (SELECT id, id FROM items UNION SELECT id, b FROM reached JOIN links ON a = other),
classes AS (
    SELECT id, min(other) AS smallest, (SELECT count(*) FROM links WHERE a = id) AS n_links FROM reached GROUP BY id
)
"""

SHINGLE_CLASSES_SQL = rf"""
WITH RECURSIVE
items AS (SELECT doc_id AS id, regexp_extract_all(lower(text), '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT id, array_to_string(words[start : start + 4], ' ') AS shingle
    FROM (SELECT id, words, unnest(range(1, greatest(len(words) - 3, 2))) AS start FROM items WHERE len(words) > 0)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY id) AS size FROM shingles),
links AS (
    SELECT x.id AS a, y.id AS b FROM sized x JOIN sized y ON x.shingle = y.shingle AND x.id <> y.id
    GROUP BY a, b, x.size, y.size HAVING 5 * count(*) >= 4 * (x.size + y.size - count(*))
),
{_COMPONENTS_SQL}
SELECT id AS doc_id, smallest AS class_id, n_links, id = smallest AS kept FROM classes
"""

COSINE_COMPONENTS_SQL = f"""
WITH RECURSIVE
items AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector FROM embeddings),
usable AS MATERIALIZED (
    SELECT * FROM items
    WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector) AND len([x FOR x IN vector IF x <> 0]) > 0
),
links AS (
    SELECT x.id AS a, y.id AS b FROM usable x JOIN usable y ON x.label = y.label AND x.id <> y.id
    WHERE list_cosine_similarity(x.vector, y.vector) >= 0.93
),
{_COMPONENTS_SQL}
SELECT id AS vec_id, n_links, smallest AS component_id, id = smallest AS kept FROM classes
"""

# Base32 encodes each five bits of the digest as one character of the RFC 4648 alphabet.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
           nullif(max(page_id) OVER (PARTITION BY payload), page_id) AS refers_to
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(
           ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[n : n + 4])::INTEGER + 1] FOR n IN range(1, 160, 5)], ''
       ) AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""

BOILERPLATE_LINES_SQL = rf"""
WITH
texts AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'), {ASCII_CASES}) AS key
    FROM (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position FROM texts)
),
judged AS (SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS is_dropped FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT is_dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

WORD_OCCURRENCES_SQL = rf"""
SELECT doc_id, translate(unnest(regexp_extract_all(text, '[A-Za-z\x{{C0}}-\x{{FF}}]+')), {ASCII_CASES}) AS word
FROM documents
"""

# Spelling variant groups for the ``occurrences`` table (word). Two words are at edit distance 1 if deleting a letter
# from one gives the other, or if deleting the letter at the same position in both makes them equal.
VARIANT_GROUPS_SQL = """
WITH RECURSIVE
words AS MATERIALIZED (SELECT word, count(*) AS n FROM occurrences WHERE length(word) >= 6 GROUP BY word HAVING n >= 5),
shortened AS MATERIALIZED (
    SELECT word, place, word[: place - 1] || word[place + 1 :] AS rest
    FROM (SELECT word, unnest(range(1, length(word) + 1)) AS place FROM words)
),
deletions AS (SELECT word, rest FROM shortened WHERE rest IN (SELECT word FROM words)),
near(word, other) AS (
    SELECT a.word, b.word FROM shortened a JOIN shortened b USING (place, rest) WHERE a.word <> b.word
    UNION SELECT word, rest FROM deletions UNION SELECT rest, word FROM deletions
),
best AS (
    SELECT near.word, count(*) AS n_near, first(other ORDER BY n DESC, other) AS other, max(n) AS other_n
    FROM near JOIN words ON words.word = other GROUP BY near.word
),
formed AS MATERIALIZED (
    SELECT word, if(other_n >= 5 * n, other, NULL) AS form, n, coalesce(n_near, 0) AS n_near,
           if(other_n >= 5 * n, other_n, NULL) AS form_n
    FROM words LEFT JOIN best USING (word)
),
reached(word, other, steps) AS (
    SELECT word, word, 0 FROM words UNION ALL
    SELECT reached.word, form, steps + 1 FROM reached JOIN formed ON formed.word = other WHERE form IS NOT NULL
)
SELECT word, form, root, n, n_near, form_n
FROM formed JOIN (SELECT word, arg_max(other, steps) AS root FROM reached GROUP BY word) USING (word)
"""

SPELLING_VARIANTS_SQL = (
    f"WITH occurrences AS ({WORD_OCCURRENCES_SQL}) SELECT * FROM ({VARIANT_GROUPS_SQL})"
)
