"""Independent DuckDB reference queries for each streaming job's output after all input is read."""

from reviewmill.functions.times_sql import utc_day
from reviewmill.plans.landing_sql import JUDGED_PLAY_LINES
from reviewmill.plans.sentiment_sql import naive_bayes_scores_sql
from reviewmill.plans.staging_sql import STAGE_IOS_REVIEWS, STAGE_PLAY_REVIEWS

_OLDEST_FIRST = "ORDER BY fetched_at, review_text NULLS FIRST, score NULLS FIRST"

STREAM_LOAD_PLAY_REVIEWS = f"""
SELECT f.app_name, f.file_day, count(DISTINCT file_id) AS files,
       count(*) FILTER (accepted) AS loaded,
       count(*) FILTER (NOT accepted) AS rejected,
       to_timestamp(max(TRY_CAST(record ->> 'at' AS BIGINT)) FILTER (accepted)) AS newest_review
FROM landing_files f LEFT JOIN ({JUDGED_PLAY_LINES}) USING (file_id)
WHERE feed = 'play_reviews' GROUP BY f.app_name, f.file_day
"""

STREAM_STAGE_REVIEWS = f"{STAGE_PLAY_REVIEWS} UNION ALL {STAGE_IOS_REVIEWS}"

STREAM_LATEST_REVIEWS = f"""
SELECT review_id, last(review_text {_OLDEST_FIRST}) AS review_text,
       last(score {_OLDEST_FIRST}) AS score, max(fetched_at) AS last_fetched_at,
       first(score {_OLDEST_FIRST}) AS first_score, min(fetched_at) AS first_fetched_at,
       count(*) AS copies, count(reply_text) > 0 AS answered
FROM play_reviews GROUP BY review_id
"""

STREAM_APP_RELEASES = """
SELECT platform, app_name, app_version, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       last(updated_at ORDER BY fetched_at) AS updated_at,
       last(score ORDER BY fetched_at) AS rating,
       last(ratings ORDER BY fetched_at) AS rating_count
FROM (SELECT 'Play Store' AS platform, app_name, app_version, fetched_at, updated_at, score, ratings
      FROM play_details
      UNION ALL
      SELECT 'App Store', app_name, app_version, fetched_at, updated_at, score, reviews
      FROM ios_details)
WHERE app_version NOT IN ('', 'Bervariasi berdasarkan perangkat')
GROUP BY platform, app_name, app_version
"""

STREAM_DAILY_SENTIMENT = f"""
SELECT app_name, {utc_day("created_at")} AS review_day, count(*) AS postings,
       count(*) FILTER (score < 3) AS negative, count(*) FILTER (coalesce(score, 3) = 3) AS neutral,
       count(*) FILTER (score > 3) AS positive, avg(score) AS mean_rating
FROM (SELECT DISTINCT app_name, review_id, created_at, score FROM play_reviews)
WHERE created_at IS NOT NULL GROUP BY ALL
"""

STREAM_SCORE_SENTIMENT = naive_bayes_scores_sql(
    """
SELECT row_number() OVER () AS doc, review_id, app_name, fetched_at,
       title || ', ' || r.review_text AS review_text
FROM ios_reviews r WHERE title IS NOT NULL AND r.review_text IS NOT NULL
""",
    "review_id, app_name, fetched_at",
)
