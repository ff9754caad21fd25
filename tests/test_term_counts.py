"""Tests that counting terms in synthetic documents keeps partition sizes bounded."""

from __future__ import annotations

from pyspark.sql.functions import lit, spark_partition_id

from reviewmill.text import vocabulary
from reviewmill.text.tfidf import compute_tfidf


def test_partition_size_stays_bounded_as_term_count_grows(spark, monkeypatch):
    monkeypatch.setattr(vocabulary, "_TERMS_PER_TASK", 200, raising=False)
    documents_df = spark.range(3_000).select("id", lit(["one", "two"]).alias("terms"))
    tfidf_pdf = (
        compute_tfidf(documents_df, "id")
        .withColumn("task", spark_partition_id())
        .toPandas()
    )
    assert len(tfidf_pdf) == 6_000 and tfidf_pdf["task"].value_counts().max() < 300
    assert (abs(tfidf_pdf["weight"] - 0.5**0.5) < 1e-12).all()
