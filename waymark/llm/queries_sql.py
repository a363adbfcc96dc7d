"""Naive DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_WORD_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

EXACT_DUPLICATES = r"""
WITH digests AS (
    SELECT doc_id, length(coalesce(text, '')) AS size,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
), groups AS (
    SELECT text_sha256, first(doc_id ORDER BY size DESC, doc_id) AS keep_id, count(*) AS group_size
    FROM digests GROUP BY ALL
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256
FROM digests JOIN groups USING (text_sha256)
"""

# Returns all columns of ``document_likelihoods`` except the lattice score.
WHOLE_TOKEN_LIKELIHOODS = f"""
WITH tokens AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 7 = 2 AS held_out,
           unnest(regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_WORD_PATTERN}) || [' ']) AS token
    FROM documents
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY ALL
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
"""

# Returns all columns of ``benchmark_overlaps`` except the spans.
BENCHMARK_HITS = f"""
WITH items AS (
    SELECT item_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_ALPHANUMERIC_WORD_PATTERN}) AS w, least(len(w), 10) AS size
    FROM benchmark
), windows AS (
    SELECT DISTINCT item_id, size,
           unnest([array_to_string(w[i:i + size - 1], ' ') FOR i IN range(1, len(w) - size + 2)]) AS s
    FROM items WHERE size > 0
), texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_ALPHANUMERIC_WORD_PATTERN}) AS w FROM documents
), places AS (
    SELECT doc_id, size, unnest(range(1, len(w) - size + 2)) AS i,
           unnest([array_to_string(w[j:j + size - 1], ' ') FOR j IN range(1, len(w) - size + 2)]) AS s
    FROM texts, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item))) AS met
    FROM (SELECT doc_id, item_id::VARCHAR AS item, unnest(range(i, i + size)) AS word
          FROM places JOIN windows USING (size, s))
    GROUP BY ALL
)
SELECT doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(met), 0) AS n_items,
       sha256(coalesce(array_to_string(met, ','), '')) AS items_sha256,
       hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           regexp_extract_all(unnest(string_split_regex({_LOWERCASE_TEXT_SQL}, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS w
    FROM documents
), counts AS MATERIALIZED (
    SELECT lang, size, phrase, count(*) AS f
    FROM (SELECT lang, size,
                 unnest([array_to_string(w[i:i + size - 1], ' ') FOR i IN range(1, len(w) - size + 2)]) AS phrase
          FROM pieces, range(1, 5) sizes(size))
    GROUP BY ALL
), candidates AS (
    SELECT lang, size, phrase, f AS a, string_split(phrase, ' ') AS w FROM counts WHERE size > 1 AND f >= 30
), weakest AS (
    SELECT cut.lang, cut.phrase, a, head.f AS l, tail.f AS r, (2000000::HUGEINT * a // (l + r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, size)) AS k FROM candidates) cut
    JOIN counts head ON head.lang = cut.lang AND head.phrase = array_to_string(w[:k], ' ')
    JOIN counts tail ON tail.lang = cut.lang AND tail.phrase = array_to_string(w[k + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY cut.lang, cut.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest JOIN (SELECT lang, sum(len(w))::BIGINT AS n FROM pieces GROUP BY ALL) USING (lang)
WHERE NOT EXISTS (
    FROM candidates longer
    WHERE longer.lang = weakest.lang AND longer.phrase != weakest.phrase AND 100 * longer.a >= 80 * weakest.a
      AND contains(' ' || longer.phrase || ' ', ' ' || weakest.phrase || ' '))
QUALIFY rank <= 2000
"""
