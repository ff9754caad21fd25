"""Independent DuckDB SQL reference implementations of the text jobs.

DuckDB has no Unicode decomposition, so accent folding requires a ``lower_nfkd(text)`` UDF.
"""

from string import ascii_lowercase

from reviewmill.plans.warehouse_sql import MART_TOPIC_REVIEWS, MART_YEAR_REVIEWS

DISTINCT_REVIEWS = """
SELECT review_id, review_text, score FROM play_reviews
QUALIFY row_number() OVER (PARTITION BY review_id
                           ORDER BY fetched_at DESC, review_text DESC NULLS LAST,
                               score DESC NULLS LAST) = 1
"""

REVIEW_TEXTS = f"SELECT * FROM ({DISTINCT_REVIEWS}) WHERE review_text IS NOT NULL"


def tokenize_sql(text: str) -> str:
    return f"list_transform(regexp_extract_all({text}, '[A-Za-z]+'), lambda run: lower(run))"


WITHOUT_TAGS = "regexp_replace(review_text, '<.*?>', '', 'g')"
WORDS = tokenize_sql(WITHOUT_TAGS)
FEATURE_WORDS = f"list_filter({WORDS}, lambda word: length(word) >= 2)"
EMOJI = r"regexp_extract_all(review_text, '[\x{2600}-\x{2BFF}\x{1F300}-\x{1FAFF}]')"
TOKENS = f"list_concat({WORDS}, {EMOJI})"

CLEAN_REVIEW_TEXT = rf"""
SELECT review_id, lower(regexp_replace({WITHOUT_TAGS}, '[^A-Za-z]', ' ', 'g')) AS cleaned,
       concat(cleaned, array_to_string(list_filter(
           regexp_extract_all(review_text, '[^\t-\r\x{{85}}\p{{Z}}]+'),
           lambda piece: unicode(piece) > 127), ' ')) AS with_emoji,
       coalesce(array_to_string(list_filter({WORDS}, lambda word: NOT list_contains(stops, word)),
           ' '), '')
           AS without_stop_words
FROM (SELECT *, (SELECT coalesce(list(word), []) FROM stop_words) AS stops FROM ({REVIEW_TEXTS}))
"""

REVIEW_TOKENS = f"""
SELECT review_id, {TOKENS} AS tokens, CAST(len({WORDS}) AS INTEGER) AS word_count,
       CAST(len({EMOJI}) AS INTEGER) AS emoji_count
FROM ({REVIEW_TEXTS})
"""


def preprocess_terms_sql(
    documents_sql: str, key: str, text: str, min_terms: int = 2
) -> str:
    return f"""
SELECT {key}, string_agg(stemmed, ' ' ORDER BY place) AS review_processed,
       list(coalesce(slang.replacement, stemmed) ORDER BY place) AS terms
FROM (SELECT {key}, place, coalesce(stem.replacement, run) AS stemmed
      FROM (SELECT {key}, unnest(runs) AS run, generate_subscripts(runs, 1) AS place
            FROM (SELECT {key}, {tokenize_sql(text)} AS runs FROM ({documents_sql})))
      LEFT JOIN (FROM word_forms WHERE kind = 'stem') stem ON stem.word = run)
LEFT JOIN (FROM word_forms WHERE kind = 'slang') slang ON slang.word = stemmed
WHERE stemmed NOT IN (SELECT word FROM stop_words)
GROUP BY {key} HAVING count(*) >= {min_terms}
"""


TOPIC_CORPUS = preprocess_terms_sql(REVIEW_TEXTS, "review_id", "review_text")

EXPORT_PROCESSED_REVIEWS = f"""
WITH mart AS MATERIALIZED ({MART_YEAR_REVIEWS})
SELECT mart.*, review_processed, array_to_string(terms, ' ') AS review_formal_processed
FROM mart JOIN ({preprocess_terms_sql("FROM mart", "review_id", "review")}) USING (review_id)
"""

TOPIC_VOCABULARY = f"""
WITH corpus AS ({TOPIC_CORPUS})
SELECT term, CAST(row_number() OVER (ORDER BY doc_freq DESC, term) - 1 AS INTEGER) AS term_id,
       doc_freq, occurrences
FROM (SELECT term, count(DISTINCT review_id) AS doc_freq, count(*) AS occurrences
      FROM (SELECT review_id, unnest(terms) AS term FROM corpus) GROUP BY term)
WHERE doc_freq >= 15 AND 2 * doc_freq <= (SELECT count(*) FROM corpus)
QUALIFY term_id < 100000
"""

BAG_OF_WORDS = f"""
SELECT review_id, term_id, term, count(*) AS term_count
FROM (SELECT review_id, unnest(terms) AS term FROM ({TOPIC_CORPUS}))
JOIN ({TOPIC_VOCABULARY}) USING (term) GROUP BY ALL
"""

WORD_INDEX = f"""
SELECT token, CAST(row_number() OVER (ORDER BY count(*) DESC, token) AS INTEGER) AS token_id,
       count(*) AS occurrences, count(DISTINCT review_id) AS reviews, token_id < 50000 AS in_use
FROM (SELECT review_id, unnest(tokens) AS token FROM ({REVIEW_TOKENS})) GROUP BY token
"""

PADDED_SEQUENCES = f"""
WITH kept AS (
    SELECT review_id, place, token_id
    FROM (SELECT review_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
          FROM ({REVIEW_TOKENS}))
    JOIN ({WORD_INDEX}) USING (token) WHERE token_id < 10000
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY place DESC) <= 120
)
SELECT review_id, list_resize(coalesce(ids, []), 120, 0) AS token_ids,
       CAST(coalesce(len(ids), 0) AS INTEGER) AS used,
       CASE WHEN score < 3 THEN [1, 0, 0] WHEN score > 3 THEN [0, 0, 1] ELSE [0, 1, 0] END
           AS label_one_hot
FROM ({REVIEW_TEXTS})
LEFT JOIN (SELECT review_id, list(token_id ORDER BY place) AS ids FROM kept GROUP BY review_id)
USING (review_id)
"""

_IOS_TEXTS = """
SELECT review_id, title || ', ' || body AS review_text
FROM (SELECT review_id, title, review_text AS body FROM ios_reviews
      QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY updated_at DESC NULLS LAST,
                                 title DESC NULLS LAST, review_text DESC NULLS LAST) = 1)
WHERE title IS NOT NULL AND body IS NOT NULL
"""

ENCODE_NEW_REVIEWS = f"""
WITH texts AS ({_IOS_TEXTS}), sequences AS (
    SELECT review_id, list(token_id ORDER BY place) FILTER (in_use) AS ids,
           count(*) FILTER (in_use IS NOT TRUE) AS strangers
    FROM (SELECT review_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
          FROM (SELECT review_id, {TOKENS} AS tokens FROM texts))
    LEFT JOIN ({WORD_INDEX}) USING (token) GROUP BY review_id
), counted AS (
    SELECT review_id, term_id, CAST(count(*) AS INTEGER) AS times
    FROM (SELECT review_id, unnest(terms) AS term
          FROM ({preprocess_terms_sql("FROM texts", "review_id", "review_text", 0)}))
    LEFT JOIN ({TOPIC_VOCABULARY}) USING (term) GROUP BY ALL
), bags AS (
    SELECT review_id, list(term_id ORDER BY term_id) FILTER (term_id >= 0) AS ids,
           list(times ORDER BY term_id) FILTER (term_id >= 0) AS counts,
           sum(times) FILTER (term_id IS NULL) AS strangers
    FROM counted GROUP BY review_id
)
SELECT review_id, coalesce(sequences.ids, []) AS token_ids,
       CAST(coalesce(sequences.strangers, 0) AS INTEGER) AS unknown_tokens,
       coalesce(bags.ids, []) AS term_ids, coalesce(counts, []) AS term_counts,
       CAST(coalesce(bags.strangers, 0) AS INTEGER) AS unknown_terms
FROM texts LEFT JOIN sequences USING (review_id) LEFT JOIN bags USING (review_id)
"""

PREPARE_WITH_CUSTOM_STAGES = rf"""
WITH stemmed AS (
    SELECT review_id, (SELECT coalesce(list(word), []) FROM stop_words) AS stops,
           [regexp_replace(regexp_replace(word, '^(.{{4,}})(kun|nyo|en)$', '\1'),
                           '^(mu|bor|da|tur)(.{{4,}})$', '\2')
            FOR word IN {tokenize_sql("review")}] AS stems
    FROM ({MART_TOPIC_REVIEWS}) WHERE review IS NOT NULL
)
SELECT review_id, coalesce(array_to_string(words, ' '), '') AS review_processed,
       [array_to_string([if(length(run) > 2, run[1], run) FOR run IN
            regexp_extract_all(word, '{"+|".join(ascii_lowercase)}+')], '') FOR word IN words]
           AS terms
FROM (SELECT review_id, [stem FOR stem IN stems IF NOT list_contains(stops, stem)] AS words
      FROM stemmed)
"""


def _tfidf_sql(documents_sql: str, key: str) -> str:
    return f"""
WITH documents AS ({documents_sql}), counted AS (
    SELECT {key}, term, count(*) AS term_count, count(*) OVER (PARTITION BY term) AS doc_freq
    FROM (SELECT {key}, unnest(terms) AS term FROM documents) GROUP BY {key}, term
)
SELECT * EXCLUDE (raw), raw / sqrt(sum(raw * raw) OVER (PARTITION BY {key})) AS weight
FROM (SELECT *, term_count * (1 + ln((1 + (SELECT count(*) FROM documents)) / (1 + doc_freq)))
    AS raw
      FROM counted)
"""


TFIDF_WEIGHTS = _tfidf_sql(
    f"SELECT review_id, {FEATURE_WORDS} AS terms FROM ({REVIEW_TEXTS})", "review_id"
)

TFIDF_ACCENT_FOLDED = _tfidf_sql(
    r"""
SELECT document_no,
       regexp_extract_all(regexp_replace(lower_nfkd(review_text), '[^\x00-\x7F]', '', 'g'),
                          '[A-Za-z0-9_]{2,}') AS terms
FROM tagged_reviews WHERE review_text IS NOT NULL
""",
    "document_no",
)
