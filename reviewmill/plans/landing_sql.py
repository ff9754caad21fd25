"""Independent DuckDB SQL reference queries for the output of the ingestion jobs."""

from reviewmill.functions.times_sql import utc_day, utc_time
from reviewmill.sources.feeds import IOS_DETAILS, PLAY_DETAILS, Feed

_ISO_TIME = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:?\d\d)"
_NOT_BLANK = r"'[^\s\p{Z}]'"
_JSON_TYPES = {
    "STRING": "'VARCHAR'",
    "INTEGER": "'BIGINT', 'UBIGINT'",
    "EPOCH_SECONDS": "'BIGINT', 'UBIGINT'",
    "FLOAT": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    "BOOLEAN": "'BOOLEAN'",
}


def _type_check_sql(name: str, kind: str) -> str:
    return f"coalesce(json_type(record, '$.{name}'), 'NULL') IN ('NULL', {_JSON_TYPES[kind]})"


def _parse_iso_time_sql(name: str) -> str:
    field_text = f"(record ->> '{name}')"
    is_well_formed = f"regexp_full_match({field_text}, '{_ISO_TIME}')"
    return f"CASE WHEN {is_well_formed} THEN TRY_CAST({field_text} AS TIMESTAMPTZ) END"


def _parse_utc_text_sql(name: str) -> str:
    return (
        f"to_timestamp(epoch(try_strptime(record ->> '{name}', '%Y-%m-%d %H:%M:%S')))"
    )


def _documents_sql(feed: str) -> str:
    return f"""
SELECT file_id, app_name, file_day, TRY_CAST(file_text AS JSON) AS document
FROM landing_files WHERE feed = '{feed}' AND regexp_matches(file_text, {_NOT_BLANK})
"""


def _validate_listings_sql(feed: Feed) -> str:
    checks = ["json_type(record) = 'OBJECT'"]
    for name, _, kind, mode in feed.fields:
        is_null = f"(record ->> '{name}') IS NULL"
        if mode == "REPEATED":
            element_types = f"json_type(record, '$.{name}[*]')"
            element_check = (
                f"list_has_all(['NULL', {_JSON_TYPES[kind]}], {element_types})"
            )
            checks.append(
                f"({is_null} OR json_type(record, '$.{name}') = 'ARRAY' AND {element_check})"
            )
        elif kind in _JSON_TYPES:
            checks.append(_type_check_sql(name, kind))
        else:
            timestamp_expr = (
                _parse_iso_time_sql(name)
                if kind == "TIMESTAMP"
                else _parse_utc_text_sql(name)
            )
            checks.append(f"({is_null} OR {timestamp_expr} IS NOT NULL)")
    return f"""
SELECT *, coalesce({" AND ".join(checks)}, false) AS accepted
FROM (SELECT file_id, app_name, document AS record FROM ({_documents_sql(feed.name)}))
"""


JUDGED_PLAY_LINES = f"""
SELECT *, coalesce(json_type(record) = 'OBJECT' AND {_type_check_sql("score", "INTEGER")}
                   AND {_type_check_sql("thumbsUpCount", "INTEGER")} AND {_type_check_sql("at", "INTEGER")}
                   AND {_type_check_sql("repliedAt", "INTEGER")} AND {_type_check_sql("dag_execution_date", "INTEGER")},
                   false) AS accepted
FROM (SELECT file_id, app_name, file_day, TRY_CAST(line AS JSON) AS record
      FROM (SELECT *, unnest(string_split(file_text, chr(10))) AS line
            FROM landing_files WHERE feed = 'play_reviews')
      WHERE regexp_matches(line, {_NOT_BLANK}))
"""

JUDGED_IOS_RECORDS = f"""
WITH documents AS (
    SELECT *, CASE WHEN json_type(document) = 'ARRAY' THEN 'list'
                   WHEN json_type(document) = 'OBJECT'
                        AND list_has_all(['OBJECT', 'NULL'], json_type(document, '$.*'))
                            THEN 'columns'
              END AS layout
    FROM ({_documents_sql("ios_reviews")})
), fields AS (
    SELECT file_id, app_name, file_day,
           unnest(json_keys(document)) AS field, unnest(json_extract(document, '$.*')) AS cells
    FROM documents WHERE layout = 'columns'
), records AS (
    SELECT file_id, app_name, file_day, unnest(json_extract(document, '$[*]')) AS record
    FROM documents WHERE layout = 'list'
    UNION ALL
    SELECT file_id, app_name, file_day, json_group_object(field, cell)
    FROM (SELECT *, unnest(json_keys(cells)) AS row_label,
        unnest(json_extract(cells, '$.*')) AS cell
          FROM fields)
    GROUP BY file_id, app_name, file_day, row_label
    UNION ALL
    SELECT file_id, app_name, file_day, NULL FROM documents WHERE layout IS NULL
)
SELECT *, coalesce(json_type(record) = 'OBJECT' AND {_type_check_sql("score", "INTEGER")}
                   AND ((record ->> 'updated') IS NULL OR {_parse_iso_time_sql("updated")} IS NOT NULL),
                   false) AS accepted
FROM records
"""

LOAD_PLAY_REVIEWS = f"""
SELECT app_name, file_day, record ->> 'reviewId' AS review_id, record ->> 'userName' AS user_name,
       record ->> 'userImage' AS user_image, record ->> 'content' AS review_text,
       CAST(record ->> 'score' AS BIGINT) AS score,
       CAST(record ->> 'thumbsUpCount' AS BIGINT) AS thumbs_up_count,
       record ->> 'reviewCreatedVersion' AS app_version,
       to_timestamp(CAST(record ->> 'at' AS BIGINT)) AS created_at,
       record ->> 'replyContent' AS reply_text,
       to_timestamp(CAST(record ->> 'repliedAt' AS BIGINT)) AS replied_at,
       to_timestamp(CAST(record ->> 'dag_execution_date' AS BIGINT)) AS fetched_at
FROM ({JUDGED_PLAY_LINES}) WHERE accepted
"""

LOAD_IOS_REVIEWS = f"""
SELECT app_name, file_day, record ->> 'id' AS review_id, record ->> 'userName' AS user_name,
       record ->> 'userUrl' AS user_url, record ->> 'version' AS app_version,
       CAST(record ->> 'score' AS BIGINT) AS score, record ->> 'title' AS title,
       record ->> 'text' AS review_text, record ->> 'url' AS review_url,
       {_parse_iso_time_sql("updated")} AS updated_at
FROM ({JUDGED_IOS_RECORDS}) WHERE accepted
"""

LOAD_PLAY_DETAILS = f"""
SELECT file_id, app_name, record ->> 'appId' AS app_id, record ->> 'title' AS title,
       record ->> 'version' AS app_version, CAST(record ->> 'score' AS DOUBLE) AS score,
       CAST(record ->> 'ratings' AS BIGINT) AS ratings,
       CAST(record ->> 'reviews' AS BIGINT) AS reviews,
       coalesce(CAST(record -> 'histogram' AS BIGINT[]), []) AS histogram,
       record ->> 'size' AS size_text, record ->> 'released' AS released_text,
       CAST(record ->> 'free' AS BOOLEAN) AS is_free,
       coalesce(CAST(record -> 'screenshots' AS VARCHAR[]), []) AS screenshots,
       to_timestamp(CAST(record ->> 'updated' AS BIGINT)) AS updated_at,
       {_parse_utc_text_sql("dag_execution_date")} AS fetched_at
FROM ({_validate_listings_sql(PLAY_DETAILS)}) WHERE accepted
"""

LOAD_IOS_DETAILS = f"""
SELECT file_id, app_name, CAST(record ->> 'id' AS BIGINT) AS ios_app_id,
       record ->> 'appId' AS app_id,
       record ->> 'title' AS title, record ->> 'version' AS app_version,
       coalesce(CAST(record -> 'genres' AS VARCHAR[]), []) AS genres,
       CAST(record ->> 'score' AS DOUBLE) AS score, CAST(record ->> 'reviews' AS BIGINT) AS reviews,
       record ->> 'size' AS size_text, CAST(record ->> 'free' AS BOOLEAN) AS is_free,
       coalesce(CAST(record -> 'screenshots' AS VARCHAR[]), []) AS screenshots,
       {_parse_iso_time_sql("released")} AS released_at, {_parse_iso_time_sql("updated")} AS updated_at
FROM ({_validate_listings_sql(IOS_DETAILS)}) WHERE accepted
"""

LANDING_FILE_AUDIT = f"""
WITH verdicts AS (
    SELECT file_id, accepted AS good FROM ({JUDGED_PLAY_LINES})
    UNION ALL SELECT file_id, accepted FROM ({JUDGED_IOS_RECORDS})
    UNION ALL SELECT file_id, accepted FROM ({_validate_listings_sql(PLAY_DETAILS)})
    UNION ALL SELECT file_id, accepted FROM ({_validate_listings_sql(IOS_DETAILS)})
    UNION ALL SELECT file_id, false FROM landing_files
    WHERE feed NOT IN ('play_reviews', 'ios_reviews', 'play_details', 'ios_details')
      AND regexp_matches(file_text, {_NOT_BLANK})
), counted AS (
    SELECT file_id, feed, app_name, file_day,
           count(*) FILTER (good) AS accepted, count(*) FILTER (NOT good) AS rejected
    FROM landing_files LEFT JOIN verdicts USING (file_id) GROUP BY ALL
)
SELECT *, CASE WHEN accepted + rejected = 0 THEN 'empty' WHEN rejected = 0 THEN 'ok'
               WHEN accepted = 0 THEN 'failed' ELSE 'partial' END AS status
FROM counted
"""

DAILY_DELIVERY_CHECK = """
WITH days AS (
    SELECT CAST(unnest(generate_series(min(file_day), max(file_day), INTERVAL 1 DAY)) AS DATE)
           AS file_day
    FROM landing_files
), feed_days AS (
    SELECT unnest(['play_reviews', 'ios_reviews', 'play_details', 'ios_details']) AS feed, file_day
    FROM days
), expected AS (
    SELECT *, unnest((SELECT list(app_name) FROM tracked_apps)) AS app_name FROM feed_days
)
SELECT feed, file_day, count(file_id) AS files,
       count(DISTINCT app_name) FILTER (file_id IS NOT NULL) AS apps_delivered,
       coalesce(list(app_name ORDER BY app_name) FILTER (file_id IS NULL), []) AS missing_apps
FROM expected LEFT JOIN landing_files USING (feed, file_day, app_name)
GROUP BY feed, file_day
"""

EXPORT_PLAY_REVIEW_FILES = f"""
SELECT app_name, file_day, review_id, user_name, user_image, review_text, score, thumbs_up_count,
       app_version, CAST(floor(epoch(created_at)) AS BIGINT) AS created_epoch, reply_text,
       CAST(floor(epoch(replied_at)) AS BIGINT) AS replied_epoch,
       CAST(floor(epoch(fetched_at)) AS BIGINT) AS fetched_epoch
FROM (SELECT *, {utc_day("created_at")} AS file_day FROM play_reviews WHERE created_at IS NOT NULL
      UNION ALL
      SELECT *, {utc_day("created_at")} - 1 FROM play_reviews
      WHERE {utc_time("created_at")} = TIME '00:00:00')
"""
