"""DuckDB SQL reference for manually tagged topic coherence, enumerating every sliding window."""

from reviewmill.text.text_sql import preprocess_terms_sql

PREPARED_TAGGED_REVIEWS = f"""
SELECT document_no, topic_tag, terms
FROM ({preprocess_terms_sql("FROM tagged_reviews", "document_no", "review_text")})
JOIN tagged_reviews USING (document_no)
"""

TOPIC_COHERENCE = f"""
WITH documents AS MATERIALIZED ({PREPARED_TAGGED_REVIEWS}), topics AS (
    SELECT topic_tag, list(term ORDER BY n DESC, term)[1:10] AS top_terms
    FROM (SELECT topic_tag, term, count(*) AS n
          FROM (SELECT topic_tag, unnest(terms) AS term FROM documents) GROUP BY ALL)
    WHERE topic_tag IS NOT NULL GROUP BY topic_tag
), windows AS (
    SELECT document_no, terms, unnest(generate_series(1, greatest(1, len(terms) - 109))) AS start
    FROM documents
), held AS MATERIALIZED (
    FROM (SELECT document_no, start, unnest(list_distinct(terms[start:start + 109])) AS term
          FROM windows)
    WHERE term IN (SELECT unnest(top_terms) FROM topics)
), shares AS MATERIALIZED (
    SELECT x.term AS a, y.term AS b, count(*) / (SELECT count(*) FROM windows) AS p
    FROM held x JOIN held y USING (document_no, start) GROUP BY x.term, y.term
), pairs AS (
    SELECT topic_tag, t.a, t.b, coalesce(ab.p, 0) + 1e-12 AS joint,
           ln(joint / (aa.p * bb.p)) / -ln(joint) AS npmi
    FROM (SELECT *, unnest(top_terms) AS b FROM (SELECT *, unnest(top_terms) AS a FROM topics)) t
    LEFT JOIN shares ab ON ab.a = t.a AND ab.b = t.b
    JOIN shares aa ON aa.a = t.a AND aa.b = t.a
    JOIN shares bb ON bb.a = t.b AND bb.b = t.b
), cosines AS (
    SELECT topic_tag, list_cosine_similarity(list(npmi ORDER BY b), list(whole ORDER BY b))
           AS cosine
    FROM (SELECT *, sum(npmi) OVER (PARTITION BY topic_tag, b) AS whole FROM pairs)
    GROUP BY topic_tag, a
)
SELECT topic_tag, top_terms,
       (SELECT avg(cosine) FROM cosines WHERE topic_tag = t.topic_tag) AS coherence,
       (SELECT avg(npmi) FROM pairs WHERE topic_tag = t.topic_tag AND a <> b) AS mean_npmi
FROM topics t
"""
