"""Independent DuckDB SQL reference queries for the closed-form sentiment models."""

from reviewmill.plans.profiling_sql import POLAR_REVIEWS
from reviewmill.text.text_sql import FEATURE_WORDS

_HOLDOUT = (
    f"SELECT review_id AS doc, * FROM ({POLAR_REVIEWS}) WHERE md5(review_id) < '4'"
)


def _tfidf_vectors_sql(documents_table: str) -> str:
    return f"""
SELECT doc, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY doc)) AS value
FROM (SELECT doc, term, count(*) * idf AS raw
      FROM (SELECT doc, unnest({FEATURE_WORDS}) AS term FROM {documents_table})
          JOIN vocabulary USING (term)
      GROUP BY doc, term, idf)
"""


def _feature_ctes_sql(input_query: str) -> str:
    return f"""
WITH training AS MATERIALIZED (
    SELECT review_id AS doc, * FROM ({POLAR_REVIEWS}) WHERE md5(review_id) >= '4'
), scored AS MATERIALIZED ({input_query}), sizes AS (
    SELECT count(*) AS n, count(*) FILTER (label = 0) AS n0, count(*) FILTER (label = 1) AS n1
    FROM training
), vocabulary AS MATERIALIZED (
    SELECT term, 1 + ln((1 + (SELECT n FROM sizes)) / (1 + count(DISTINCT doc))) AS idf
    FROM (SELECT doc, unnest({FEATURE_WORDS}) AS term FROM training) GROUP BY term
), sums AS MATERIALIZED (
    SELECT term, sum(value * (1 - label)) AS sum0, sum(value * label) AS sum1
    FROM ({_tfidf_vectors_sql("training")}) JOIN training USING (doc) GROUP BY term
), vectors AS ({_tfidf_vectors_sql("scored")})
"""


def naive_bayes_scores_sql(input_query: str, columns: str) -> str:
    """Build naive Bayes scoring SQL for input rows with a unique ``doc`` and a ``review_text``."""
    return f"""{_feature_ctes_sql(input_query)}, evidence AS (
    SELECT doc, sum(value * log_odds) AS log_odds
    FROM vectors
    JOIN (SELECT term, ln((sum1 + 1) / sum(sum1 + 1) OVER ())
        - ln((sum0 + 1) / sum(sum0 + 1) OVER ())
                 AS log_odds FROM sums) USING (term)
    GROUP BY doc
)
SELECT {columns}, probability, CAST(probability > 0.5 AS INTEGER) AS predicted
FROM (SELECT *, 1 / (1 + (SELECT n0 / n1 FROM sizes) * exp(-coalesce(log_odds, 0))) AS probability
      FROM scored LEFT JOIN evidence USING (doc))
"""


SENTIMENT_NAIVE_BAYES = naive_bayes_scores_sql(_HOLDOUT, "review_id, label")

SENTIMENT_NEAREST_CENTROID = f"""{_feature_ctes_sql(_HOLDOUT)}, centroids AS (
    SELECT term, sum0 / (SELECT nullif(n0, 0) FROM sizes) AS c0,
           sum1 / (SELECT nullif(n1, 0) FROM sizes) AS c1
    FROM sums
), own_terms AS (
    SELECT doc, sum((value - c0) ^ 2 - c0 ^ 2) AS gap0, sum((value - c1) ^ 2 - c1 ^ 2) AS gap1
    FROM vectors JOIN centroids USING (term) GROUP BY doc
)
SELECT *, CAST(coalesce(distance_1 < distance_0, distance_1 IS NOT NULL) AS INTEGER) AS predicted
FROM (SELECT review_id, label,
             sqrt((SELECT sum(c0 ^ 2) FROM centroids) + coalesce(gap0, 0)) AS distance_0,
             sqrt((SELECT sum(c1 ^ 2) FROM centroids) + coalesce(gap1, 0)) AS distance_1
      FROM scored LEFT JOIN own_terms USING (doc))
"""

SENTIMENT_CONFUSION_MATRIX = f"""
SELECT label, predicted, count(review_id) AS reviews
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) pairs(label, predicted)
LEFT JOIN ({SENTIMENT_NAIVE_BAYES}) USING (label, predicted) GROUP BY ALL
"""

SENTIMENT_CLASS_REPORT = f"""
WITH outcomes AS MATERIALIZED ({SENTIMENT_NAIVE_BAYES}), classes AS (
    SELECT CAST(class AS VARCHAR) AS entry, count(*) FILTER (label = predicted) AS hits,
           count(*) FILTER (label = class) AS support,
           coalesce(hits / nullif(count(*) FILTER (predicted = class), 0), 0) AS p,
           coalesce(hits / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM (SELECT *, unnest(list_distinct([label, predicted])) AS class FROM outcomes) GROUP BY class
)
SELECT entry, p AS precision, r AS recall, f AS f1, CAST(support AS BIGINT) AS support
FROM (SELECT entry, p, r, f, support FROM classes
      UNION ALL
      SELECT 'macro avg', avg(p), avg(r), avg(f), sum(support) FROM classes
      UNION ALL
      SELECT 'weighted avg', sum(p * support) / sum(support), sum(r * support) / sum(support),
             sum(f * support) / sum(support), sum(support) FROM classes
      UNION ALL
      SELECT 'accuracy', sum(hits) / sum(support) AS share, share, share, sum(support) FROM classes)
WHERE support IS NOT NULL
"""
