"""Independent DuckDB SQL reference queries for the dimensions, facts and marts.

DuckDB has no SHA-512, so callers must register ``sha512_base64(text)`` for queries with hash keys.
"""

from reviewmill.functions.times_sql import utc_day, utc_time
from reviewmill.plans.staging_sql import STAGED_DETAILS, STAGED_REVIEWS, order_desc_sql

_DETAIL_ORDER = order_desc_sql(
    "run_at updated_date platform screenshots app_id alt_app_id app_name url version description "
    "genre_id genre rating rating_count review_count original_price is_on_sale is_free currency "
    "size_in_byte min_os_version released_date recent_changes developer developer_id "
    "developer_email developer_website content_rating"
)


def sentiment(rating: str) -> str:
    return f"CASE WHEN {rating} > 3 THEN 2 WHEN {rating} < 3 THEN 0 ELSE 1 END"


def _date_key(timestamp: str) -> str:
    return f"""(SELECT min(date_key) FROM calendar_days
                WHERE DATE '1899-12-30' + CAST(day_serial AS INTEGER) = {utc_day(timestamp)})"""


def _time_key(timestamp: str) -> str:
    return f"""(SELECT min(time_key) FROM clock_seconds
                WHERE time_id = CAST({utc_time(timestamp)} AS VARCHAR))"""


def _app_key_sql(alt_app_id: str, version: str) -> str:
    return f"""(SELECT min(id) FROM apps
                WHERE alt_app_id = {alt_app_id} AND platform = r.platform AND version = {version})"""


CURRENT_REVIEWS = f"""
SELECT * FROM ({STAGED_REVIEWS})
QUALIFY row_number() OVER (
    PARTITION BY review_id ORDER BY run_at DESC, platform = 'Play Store' DESC, app_name DESC) = 1
"""

CURRENT_APP_DETAILS = f"""
SELECT sha512_base64(concat_ws(', ', app_id, version)) AS id, * FROM ({STAGED_DETAILS})
QUALIFY row_number() OVER (PARTITION BY concat_ws(', ', app_id, version)
    ORDER BY {_DETAIL_ORDER}) = 1
"""

APP_DIMENSION = f"""
SELECT * EXCLUDE (rating, rating_count, review_count, original_price, size_in_byte, updated_date,
       run_at)
FROM ({CURRENT_APP_DETAILS})
"""

REVIEW_DIMENSION = f"""
SELECT sha512_base64(review_id) AS id, review_id, review, reply, replied_at, platform
FROM ({CURRENT_REVIEWS})
"""

USER_DIMENSION = f"""
SELECT sha512_base64(user_name || user_image) AS id, *
FROM (SELECT DISTINCT user_name, user_image FROM ({STAGED_REVIEWS}))
"""

_WITH_APPS = f"WITH apps AS MATERIALIZED ({CURRENT_APP_DETAILS})"

_WITH_KEYED_REVIEWS = f"""{_WITH_APPS}, matched AS (
    SELECT *, {_app_key_sql("r.app_id", "r.app_version")} AS version_key,
           {_app_key_sql("r.app_id", "''")} AS default_key,
           sha512_base64(user_name || user_image) AS user_key,
           {_date_key("r.created_date")} AS review_date_key,
           {_time_key("r.created_date")} AS review_time_key
    FROM ({CURRENT_REVIEWS}) r
), keyed AS (SELECT *, coalesce(version_key, default_key) AS app_key FROM matched)
"""

_WITH_KEYED_VERSIONS = f"""{_WITH_APPS}, keyed AS (
    SELECT *, coalesce({_app_key_sql("r.alt_app_id", "r.version")},
                       {_app_key_sql("r.alt_app_id", "''")}) AS app_key,
           {_date_key("r.updated_date")} AS updated_date_key,
           {_time_key("r.updated_date")} AS updated_time_key
    FROM apps r WHERE version <> ''
)
"""

REVIEW_FACT = f"""{_WITH_KEYED_REVIEWS}
SELECT app_key, sha512_base64(review_id) AS review_key, user_key, review_date_key, review_time_key,
       rating, thumbs_up_count
FROM keyed
"""

APP_INFO_FACT = f"""{_WITH_KEYED_VERSIONS}
SELECT app_key, original_price, rating, rating_count, review_count, size_in_byte,
       updated_date_key, updated_time_key
FROM keyed
"""

FACT_KEY_COVERAGE = f"""{_WITH_KEYED_REVIEWS}
SELECT app_name, platform, count(*) AS reviews, count(version_key) AS exact_version,
       count(default_key) FILTER (version_key IS NULL) AS default_version,
       count(*) - count(app_key) AS no_app, count(*) - count(user_key) AS no_user,
       count(*) - count(review_date_key) AS no_date, count(*) - count(review_time_key) AS no_time
FROM keyed GROUP BY app_name, platform
"""

RELEASE_REVIEW_SUMMARY = f"""{_WITH_KEYED_REVIEWS}
SELECT a.id AS app_key, a.app_id, a.version, a.platform, a.updated_date, a.rating AS store_rating,
       count(r.review_id) AS reviews, count(*) FILTER (r.rating < 3) AS negative,
       count(*) FILTER (r.rating > 3) AS positive, avg(r.rating) AS mean_rating
FROM apps a LEFT JOIN keyed r ON r.app_key = a.id
WHERE a.version <> '' GROUP BY ALL
"""

MART_APP_REVIEWS = f"""{_WITH_KEYED_REVIEWS}
SELECT a.app_name, a.app_id, a.alt_app_id, review_id,
       CASE WHEN user_key IS NOT NULL THEN user_name END AS user_name,
       CASE WHEN user_key IS NOT NULL THEN user_image END AS user_image,
       review, r.rating, thumbs_up_count, a.version AS app_version,
       CASE WHEN review_date_key + review_time_key IS NOT NULL
           THEN r.created_date END AS created_date,
       reply, replied_at, r.platform
FROM keyed r LEFT JOIN apps a ON a.id = r.app_key
"""

MART_YEAR_REVIEWS = f"""{MART_APP_REVIEWS}
WHERE review_date_key IS NOT NULL AND year({utc_day("r.created_date")}) = 2021
"""

MART_UPDATE_INSIGHT = f"""{_WITH_KEYED_VERSIONS}
SELECT a.app_id, a.alt_app_id, a.version, a.platform, r.rating, r.rating_count, r.review_count,
       CASE WHEN updated_date_key + updated_time_key IS NOT NULL
           THEN r.updated_date END AS updated_date
FROM keyed r LEFT JOIN apps a ON a.id = r.app_key
"""

MART_UPDATE_RELEASE = (
    f"SELECT app_id, alt_app_id, version, updated_date FROM ({MART_UPDATE_INSIGHT})"
)

MART_SENTIMENT_DATASET = f"""
SELECT sha512_base64(review_id) AS review_key, review, rating, {sentiment("rating")} AS sentiment
FROM ({CURRENT_REVIEWS})
"""

MART_SENTIMENT_SAMPLE = f"""
SELECT review_key, review, rating, sentiment
FROM (SELECT *, count(*) OVER () AS n, count(*) OVER (PARTITION BY rating) AS of_rating
      FROM ({MART_SENTIMENT_DATASET}))
WHERE of_rating > least(10000, n / 50) AND sentiment <> 1 AND review IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY rating ORDER BY md5('42' || review_key), review_key)
        <= least(66000, ceil(n / 10))
"""

MART_TOPIC_REVIEWS = f"""
SELECT review_id, review, rating,
       CASE WHEN {_time_key("r.created_date")} IS NOT NULL THEN r.created_date END AS created_date
FROM ({CURRENT_REVIEWS}) r
WHERE {utc_day("r.created_date")} BETWEEN DATE '2020-11-01' AND DATE '2021-12-01'
  AND {_date_key("r.created_date")} IS NOT NULL
"""
