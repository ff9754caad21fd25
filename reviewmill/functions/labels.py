"""Sentiment labels derived from star ratings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if, when

NEGATIVE, NEUTRAL, POSITIVE = 0, 1, 2
SENTIMENT_NAMES = ("negative", "neutral", "positive")
NEUTRAL_RATING = 3


def sentiment(rating_col: str) -> Column:
    """Label ratings below three stars negative, above three positive, and three or null neutral."""
    rating = col(rating_col)
    return (
        when(rating > NEUTRAL_RATING, POSITIVE)
        .when(rating < NEUTRAL_RATING, NEGATIVE)
        .otherwise(NEUTRAL)
    )


def polarity(rating_col: str) -> Column:
    """Return the binary label: 0 for negative, 1 for positive and null for neutral."""
    rating = col(rating_col)
    return when(rating > NEUTRAL_RATING, 1).when(rating < NEUTRAL_RATING, 0)


def sentiment_counts(rating_col: str) -> list[Column]:
    """Return count aggregates named ``negative``, ``neutral`` and ``positive``."""
    return [
        count_if(sentiment(rating_col) == label).alias(name)
        for label, name in enumerate(SENTIMENT_NAMES)
    ]
