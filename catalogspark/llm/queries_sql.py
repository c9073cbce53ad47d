"""DuckDB reference implementations of the corpus queries, where expressible in SQL."""

EXACT_GROUPS = r"""
WITH squeezed AS (
    SELECT doc_id, length(coalesce(text, '')) AS size,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY content ORDER BY size DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       keep_id = doc_id AS kept,
       sha256(content) AS text_sha256
FROM squeezed
"""

# Covers all language-model score columns except those produced by the model itself.
UNIGRAM_SCORES = r"""
WITH RECURSIVE checksums(doc_id, step, crc) AS (
    SELECT doc_id, 0, 4294967295::BIGINT FROM documents
    UNION ALL
    SELECT doc_id, step + 1,
           xor(crc >> 1,
               (xor(crc, ascii((doc_id::VARCHAR)[step // 8 + 1]) >> (step % 8)) & 1) * 3988292384)
    FROM checksums WHERE step < 8 * length(doc_id::VARCHAR)),
folded AS (
    SELECT doc_id, xor(crc, 4294967295) % 7 = 2 AS held_out,
           translate(coalesce(text, ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents JOIN checksums USING (doc_id) WHERE step = 8 * length(doc_id::VARCHAR)),
tokens AS (
    SELECT doc_id, held_out,
           unnest(list_append(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), '')) AS token
    FROM folded),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(seen), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, n AS train_tokens,
       fsum(log10((coalesce(seen, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
"""
