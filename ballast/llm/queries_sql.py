"""DuckDB equivalents of the corpus queries, for the columns that can be expressed in SQL."""

# Fold assignment requires CRC-32, so `documents` must provide a precomputed `held_out` column.
UNIGRAM_SCORES_SQL = r"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), '')) AS word
    FROM documents
), counts AS (
    SELECT word, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY word
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (word), totals
GROUP BY doc_id, held_out, n
"""

GRID_DEVIATIONS_SQL = """
WITH on_grid AS (
    SELECT vec_id, [floor(64 * c::DOUBLE)::BIGINT + 1000000 FOR c IN embedding] AS x
    FROM embeddings
    WHERE len([c FOR c IN embedding IF isfinite(c)]) = len(embedding)
), sums AS (
    SELECT place, count(*) AS n, sum(entry) AS s
    FROM (SELECT unnest(x) AS entry, unnest(range(len(x))) AS place
          FROM (SELECT DISTINCT x FROM on_grid))
    GROUP BY place
)
SELECT vec_id, n, sum((n * entry - s) * (n * entry - s))::BIGINT AS deviation
FROM (SELECT vec_id, unnest(x) AS entry, unnest(range(len(x))) AS place FROM on_grid)
JOIN sums USING (place)
GROUP BY vec_id, n
"""
