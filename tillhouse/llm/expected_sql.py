"""Brute-force DuckDB SQL that computes the expected results for some of the corpus queries."""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS steps
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT asking.vec_id AS query_id, other.vec_id,
        list_inner_product(asking.steps, other.steps)::BIGINT AS score
    FROM vectors asking JOIN vectors other ON asking.vec_id <> other.vec_id
    WHERE asking.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER best_first)::INTEGER AS rank, vec_id, score
FROM scored
WINDOW best_first AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY row_number() OVER best_first <= 20
"""

_WORDS_SQL = r"""
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
"""

TEXT_DUPLICATES_SQL = f"""
WITH RECURSIVE worded AS ({_WORDS_SQL}),
listed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
),
shingles AS (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word, 1) OVER along, lead(word, 2) OVER along) AS shingle
    FROM listed
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 2, 1)
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
        GROUP BY ALL
    )
    JOIN sizes a ON a.doc_id = one
    JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 90 * (a.size + b.size - shared)
),
reach (doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, coalesce(min(size), 0) AS n_shingles, min(reached) AS component_id,
    (SELECT count(*) FROM links WHERE one = reach.doc_id) AS n_links
FROM reach LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
"""

# Covers every column of `perplexities` except the two specific to the smoothed model.
UNIGRAM_SCORES_SQL = f"""
WITH RECURSIVE checksums (doc_id, bits_done, state) AS (
    SELECT doc_id, 0, 4294967295::BIGINT FROM documents
    UNION ALL
    SELECT doc_id, bits_done + 1, xor(state >> 1, 3988292384 * (
        xor(state, ascii((doc_id::VARCHAR)[bits_done // 8 + 1]) >> (bits_done % 8)) & 1
    ))
    FROM checksums
    WHERE bits_done < 8 * length(doc_id::VARCHAR)
),
folds AS (
    SELECT doc_id, xor(arg_max(state, bits_done), 4294967295) % 7 = 2 AS held_out
    FROM checksums
    GROUP BY doc_id
),
tokens AS (
    SELECT doc_id, held_out, unnest(list_append(words, ' ')) AS token
    FROM ({_WORDS_SQL}) JOIN folds USING (doc_id)
),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
    (SELECT count(*) FROM tokens WHERE NOT held_out) AS train_tokens,
    fsum(log10((coalesce(seen, 0) + 1) / (SELECT coalesce(sum(seen + 1), 0) + 1 FROM counts)))
        AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""
