"""Independent DuckDB reference queries for the pretrained embedding jobs."""

from reviewmill.text.text_sql import REVIEW_TEXTS, WORD_INDEX, WORDS

_COMPLETE_VECTORS = """
SELECT * FROM word_vectors
WHERE len(embedding) = 100 AND len(list_filter(embedding, lambda value: isfinite(value))) = 100
"""

SIMILAR_WORDS = f"""
WITH usable AS MATERIALIZED (
    SELECT word, CAST(embedding AS DOUBLE[]) AS vector FROM ({_COMPLETE_VECTORS})
    WHERE list_max(embedding) > 0 OR list_min(embedding) < 0
)
SELECT word,
       CAST(row_number() OVER (PARTITION BY word ORDER BY round(similarity, 9) DESC, neighbour)
            AS INTEGER) AS neighbour_rank,
       neighbour, similarity
FROM (SELECT a.word, b.word AS neighbour, list_cosine_similarity(a.vector, b.vector) AS similarity
      FROM usable a JOIN usable b ON a.word <> b.word)
QUALIFY neighbour_rank <= 10
"""

EMBEDDING_MATRIX = f"""
SELECT token_id, token, word IS NOT NULL AS found,
       coalesce(embedding, list_resize(CAST([] AS FLOAT[]), 100, 0)) AS embedding
FROM (SELECT token_id, token FROM ({WORD_INDEX}) UNION ALL SELECT 0, NULL)
LEFT JOIN ({_COMPLETE_VECTORS}) ON word = token
"""

REVIEW_MEAN_VECTORS = f"""
SELECT review_id, CAST(max(n) AS INTEGER) AS words_used, list(mean ORDER BY place) AS mean_vector
FROM (SELECT review_id, place, count(*) AS n, avg(CAST(value AS DOUBLE)) AS mean
      FROM (SELECT review_id, unnest(embedding) AS value, generate_subscripts(embedding, 1) AS place
            FROM (SELECT review_id, unnest({WORDS}) AS word FROM ({REVIEW_TEXTS}))
            JOIN ({_COMPLETE_VECTORS}) USING (word)
            WHERE word NOT IN (SELECT word FROM stop_words))
      GROUP BY review_id, place)
GROUP BY review_id
"""
