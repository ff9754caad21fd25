"""Independent DuckDB SQL reference queries for the staging jobs."""

from reviewmill.functions.times_sql import EPOCH, in_daily_window, one_am_utc, utc_day

_MIGRATION = "TIMESTAMPTZ '2021-04-04 00:00:00+00'"


def order_desc_sql(columns: str) -> str:
    return ", ".join(f"{name} DESC NULLS LAST" for name in columns.split())


PLAY_COPY_ORDER = order_desc_sql(
    "fetched_at app_name user_name user_image review_text score thumbs_up_count app_version "
    "created_at reply_text replied_at"
)
_IOS_COPY_ORDER = order_desc_sql(
    "updated_at user_name user_url app_version score title review_text review_url fetched_at"
)


def _parse_number_sql(text: str) -> str:
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+) *"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN CAST({text} AS DOUBLE) END"


def _play_reviews_sql(run_at: str, condition: str) -> str:
    return f"""
SELECT app_name, play_app_id AS app_id, review_id, user_name, user_image, review_text AS review,
       score AS rating, thumbs_up_count, app_version, created_at AS created_date,
       coalesce(reply_text, '') AS reply, coalesce(replied_at, {EPOCH}) AS replied_at,
       'Play Store' AS platform, {run_at} AS run_at
FROM (SELECT * FROM play_reviews
      QUALIFY row_number() OVER (PARTITION BY app_name, review_id ORDER BY {PLAY_COPY_ORDER}) = 1)
JOIN tracked_apps USING (app_name)
WHERE {condition}
"""


STAGE_PLAY_REVIEWS = _play_reviews_sql(
    one_am_utc(utc_day("created_at")), in_daily_window("created_at")
)

BACKFILL_PLAY_REVIEWS = _play_reviews_sql(
    _MIGRATION, "created_at < TIMESTAMPTZ '2021-03-28 00:00:00+00'"
)

STAGE_IOS_REVIEWS = f"""
SELECT app_name, CAST(ios_app_id AS VARCHAR) AS app_id, review_id, user_name, '' AS user_image,
       title || ', ' || review_text AS review, score AS rating,
       CAST(0 AS BIGINT) AS thumbs_up_count,
       app_version, updated_at AS created_date, '' AS reply, {EPOCH} AS replied_at,
       'App Store' AS platform, {one_am_utc(utc_day("updated_at"))} AS run_at
FROM (SELECT * FROM ios_reviews
      QUALIFY row_number() OVER (PARTITION BY app_name, review_id ORDER BY {_IOS_COPY_ORDER}) = 1)
JOIN tracked_apps USING (app_name)
WHERE {in_daily_window("updated_at")}
"""

_RELEASED_DATE = r"""
CASE WHEN regexp_full_match(released_text, '\d{1,2} [A-Za-z]{3} \d{4}') THEN to_timestamp(epoch(
    TRY_CAST(split_part(released_text, ' ', 3) || '-' || list_position(
        ['Jan', 'Feb', 'Mar', 'Apr', 'Mei', 'Jun', 'Jul', 'Agu', 'Sep', 'Okt', 'Nov', 'Des'],
        split_part(released_text, ' ', 2)) || '-'
            || split_part(released_text, ' ', 1) AS DATE))) END
"""

STAGE_PLAY_DETAILS = rf"""
SELECT app_id, play_app_id AS alt_app_id, title AS app_name, store_url AS url,
       nullif(app_version, 'Bervariasi berdasarkan perangkat') AS version, description,
       'Play Store' AS platform, genre_id, genre, score AS rating, ratings AS rating_count,
       reviews AS review_count, {_parse_number_sql("original_price")} AS original_price, is_on_sale, is_free,
       currency,
       CASE WHEN regexp_full_match(size_text, '\d+(,\d+)?M')
            THEN CAST(replace(replace(size_text, ',', '.'), 'M', 'e6') AS DOUBLE) END
                AS size_in_byte,
       nullif(min_os_version, 'Bervariasi') AS min_os_version, {_RELEASED_DATE} AS released_date,
       updated_at AS updated_date, coalesce(screenshots, []) AS screenshots, recent_changes,
       developer, developer_id, developer_email, developer_website,
       right(content_rating, 2) AS content_rating, {one_am_utc(utc_day("updated_at"))} AS run_at
FROM (SELECT * FROM play_details QUALIFY row_number() OVER (
          PARTITION BY app_name, app_id, app_version ORDER BY fetched_at DESC) = 1)
JOIN tracked_apps USING (app_name)
WHERE {in_daily_window("updated_at")}
"""

STAGE_IOS_DETAILS = f"""
SELECT app_id, CAST(ios_app_id AS VARCHAR) AS alt_app_id, title AS app_name, store_url AS url,
       app_version AS version, description, 'App Store' AS platform,
       CAST(genre_id AS VARCHAR) AS genre_id, genre, score AS rating, reviews AS rating_count,
       reviews AS review_count, CAST(price AS DOUBLE) AS original_price, false AS is_on_sale,
       is_free, currency, {_parse_number_sql("size_text")} AS size_in_byte, min_os_version,
       released_at AS released_date,
       updated_at AS updated_date, coalesce(screenshots, []) AS screenshots, recent_changes,
       developer, CAST(developer_id AS VARCHAR) AS developer_id, '' AS developer_email,
       developer_website, content_rating, {one_am_utc(utc_day("updated_at"))} AS run_at
FROM (SELECT * FROM ios_details WHERE app_name IN (SELECT app_name FROM tracked_apps)
      QUALIFY row_number() OVER (PARTITION BY app_name, app_id, app_version,
          coalesce(screenshots, [])
                                 ORDER BY {order_desc_sql("updated_at fetched_at")}) = 1)
WHERE {in_daily_window("updated_at")}
"""


def _default_rows_sql(latest_details_sql: str, platform: str) -> str:
    return f"""
SELECT app_id, alt_app_id, app_name, store_url AS url, '' AS version, '' AS description,
       '{platform}' AS platform, CAST(genre_id AS VARCHAR) AS genre_id, genre,
       CAST(NULL AS DOUBLE) AS rating, CAST(NULL AS BIGINT) AS rating_count,
       CAST(NULL AS BIGINT) AS review_count, CAST(NULL AS DOUBLE) AS original_price,
       CAST(NULL AS BOOLEAN) AS is_on_sale, is_free, currency, CAST(NULL AS DOUBLE) AS size_in_byte,
       '' AS min_os_version, released_date, {EPOCH} AS updated_date,
       CAST([] AS VARCHAR[]) AS screenshots, '' AS recent_changes, developer,
       CAST(developer_id AS VARCHAR) AS developer_id, developer_email, developer_website,
       age_rating AS content_rating, {_MIGRATION} AS run_at
FROM ({latest_details_sql})
"""


DEFAULT_VERSIONS_PLAY = _default_rows_sql(
    f"""
SELECT *, play_app_id AS alt_app_id, {_RELEASED_DATE} AS released_date,
       right(content_rating, 2) AS age_rating
FROM play_details JOIN tracked_apps USING (app_name)
QUALIFY row_number() OVER (PARTITION BY app_name ORDER BY fetched_at DESC) = 1
""",
    "Play Store",
)

DEFAULT_VERSIONS_IOS = _default_rows_sql(
    f"""
SELECT d.*, CAST(t.ios_app_id AS VARCHAR) AS alt_app_id, released_at AS released_date,
       '' AS developer_email, content_rating AS age_rating
FROM ios_details d JOIN tracked_apps t USING (app_name)
QUALIFY row_number() OVER (
    PARTITION BY app_name ORDER BY {order_desc_sql("updated_at fetched_at")}) = 1
""",
    "App Store",
)

STAGED_REVIEWS = " UNION ALL ".join(
    [STAGE_PLAY_REVIEWS, STAGE_IOS_REVIEWS, BACKFILL_PLAY_REVIEWS]
)

STAGED_DETAILS = " UNION ALL ".join(
    [STAGE_PLAY_DETAILS, STAGE_IOS_DETAILS, DEFAULT_VERSIONS_PLAY, DEFAULT_VERSIONS_IOS]
)

MERGE_FETCHED_REVIEWS = f"""
SELECT * EXCLUDE (is_new),
       CASE WHEN bool_and(is_new) OVER review THEN 'inserted'
            WHEN bool_or(is_new) OVER review THEN 'updated' ELSE 'kept' END AS outcome
FROM (SELECT *, fetched_at >= TIMESTAMPTZ '2021-12-01 00:00:00+00' AS is_new FROM play_reviews)
WINDOW review AS (PARTITION BY review_id)
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY {PLAY_COPY_ORDER}) = 1
"""

REPLAY_DAILY_STAGING = f"""
WITH copies AS (
    SELECT * FROM play_reviews WHERE app_name IN (SELECT app_name FROM tracked_apps)
), seen_by_run AS (
    SELECT * FROM copies
    JOIN (SELECT DISTINCT app_name, review_id, {utc_day("created_at")} AS run_day FROM copies)
    USING (app_name, review_id)
    WHERE fetched_at <= {one_am_utc("run_day + 1")}
    QUALIFY row_number() OVER (
        PARTITION BY app_name, review_id, run_day ORDER BY {PLAY_COPY_ORDER}) = 1
), staged AS (
    SELECT app_name, review_id, count(*) AS runs, max(run_day) AS last_run_day,
           first(score ORDER BY run_day DESC) AS staged_rating
    FROM seen_by_run WHERE {utc_day("created_at")} = run_day AND {in_daily_window("created_at")}
    GROUP BY ALL
)
SELECT app_name, review_id, coalesce(runs, 0) AS times_staged, last_run_day, staged_rating,
       score AS latest_rating
FROM copies LEFT JOIN staged USING (app_name, review_id)
QUALIFY row_number() OVER (PARTITION BY app_name, review_id ORDER BY {PLAY_COPY_ORDER}) = 1
"""
