"""Independent DuckDB SQL reference queries for the profiling and sampling jobs."""

from reviewmill.plans.warehouse_sql import sentiment
from reviewmill.text.text_sql import (
    DISTINCT_REVIEWS,
    REVIEW_TEXTS,
    TOKENS,
    WITHOUT_TAGS,
)


def _missing_values_sql(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, column_name, count(*) AS row_count,
       (SELECT count(*) FROM {table} WHERE COLUMNS(*) IS NOT NULL) AS complete_rows,
       count(*) - count(cell) AS null_count, count(*) FILTER (cell = '') AS empty_count
FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM {table})
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
"""


REVIEW_NULL_COUNTS = f"{_missing_values_sql('play_reviews')} UNION ALL {_missing_values_sql('ios_reviews')}"

RATING_DISTRIBUTION = f"""
SELECT score AS rating, {sentiment("score")} AS sentiment, count(*) AS reviews,
       CAST(sum(count(*)) OVER () AS BIGINT) AS total, reviews / total AS share
FROM ({DISTINCT_REVIEWS}) WHERE score IS NOT NULL GROUP BY score
HAVING count(*) > least(10000, (SELECT count(DISTINCT review_id) FROM play_reviews) / 50)
"""


def _length_summary_sql(measure: str, length_expr: str) -> str:
    return f"""
SELECT '{measure}' AS measure, count(*) AS reviews, avg(n) AS mean_length,
       stddev_samp(n) AS std_length, min(n) AS min_length, quantile_cont(n, 0.25) AS p25,
       quantile_cont(n, 0.5) AS p50, quantile_cont(n, 0.75) AS p75, quantile_cont(n, 0.9) AS p90,
       max(n) AS max_length
FROM (SELECT {length_expr} AS n FROM ({REVIEW_TEXTS}))
"""


REVIEW_LENGTH_SUMMARY = " UNION ALL ".join(
    [
        _length_summary_sql("characters", f"length({WITHOUT_TAGS})"),
        _length_summary_sql("tokens", f"len({TOKENS})"),
    ]
)

FETCHED_TOKENS = f"SELECT app_name, {TOKENS} AS tokens FROM play_reviews WHERE review_text IS NOT NULL"

SENTIMENT_BALANCED_SAMPLE = f"""
SELECT *, CAST(row_number() OVER (PARTITION BY sentiment ORDER BY md5('42' || review_id), review_id)
               - 1 AS INTEGER) AS draw_no
FROM (SELECT *, {sentiment("score")} AS sentiment FROM ({DISTINCT_REVIEWS}))
QUALIFY draw_no < 700
    AND count(*) OVER (PARTITION BY sentiment) > least(100000, count(*) OVER () / 50)
"""

POLAR_REVIEWS = f"SELECT *, CAST(score > 3 AS INTEGER) AS label FROM ({REVIEW_TEXTS}) WHERE score <> 3"

STRATIFIED_THREE_WAY_SPLIT = f"""
SELECT review_id, label,
       CASE WHEN place <= ceil(n / 5) THEN 'test'
            WHEN place <= ceil(n / 5) + ceil((n - ceil(n / 5)) / 5) THEN 'valid'
            ELSE 'train' END AS split_name
FROM (SELECT *, count(*) OVER (PARTITION BY label) AS n,
             row_number() OVER (PARTITION BY label ORDER BY md5('42' || review_id), review_id)
                 AS place
      FROM ({POLAR_REVIEWS}))
"""
