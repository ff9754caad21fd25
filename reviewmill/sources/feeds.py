"""Schemas of the four source feeds: each field's name, target column, type and mode."""

from __future__ import annotations

import json
from dataclasses import dataclass
from typing import NamedTuple

SQL_TYPES = {
    "STRING": "string",
    "INTEGER": "bigint",
    "FLOAT": "double",
    "BOOLEAN": "boolean",
    "TIMESTAMP": "timestamp",
    "EPOCH_SECONDS": "timestamp",
    "UTC_TEXT": "timestamp",
}


class Field(NamedTuple):
    """A source field and the table column it maps to.

    There are three timestamp types: ``TIMESTAMP`` (ISO 8601 with an offset), ``EPOCH_SECONDS``
    (an integer) and ``UTC_TEXT`` (``YYYY-MM-DD HH:MM:SS``). Mode ``REPEATED`` denotes an array.
    """

    name: str
    column: str
    type: str = "STRING"
    mode: str = "NULLABLE"

    @property
    def repeated(self) -> bool:
        return self.mode == "REPEATED"

    @property
    def sql_type(self) -> str:
        return (
            f"array<{SQL_TYPES[self.type]}>" if self.repeated else SQL_TYPES[self.type]
        )


@dataclass(frozen=True)
class Feed:
    """The file layout and schema of a source feed.

    ``layout`` is ``lines`` (one record per line), ``table`` (one document holding an array of
    records or an object of columns) or ``object`` (one record per file). With ``any_text``, string
    fields accept any JSON value and store its JSON text instead of rejecting the record.
    """

    name: str
    layout: str
    fields: tuple[Field, ...]
    any_text: bool = False

    def __post_init__(self):
        for field in self.fields:
            if field.type not in SQL_TYPES or field.mode not in (
                "NULLABLE",
                "REPEATED",
            ):
                raise ValueError(f"Unknown type or mode in {field}")
            if field.sql_type == "array<timestamp>":
                raise ValueError(f"Lists of times are not supported: {field}")

    @classmethod
    def from_json(cls, name: str, layout: str, schema_json: str) -> Feed:
        """Build a feed from a JSON array of field definitions.

        Each definition requires ``name`` and ``type``. ``mode`` defaults to ``NULLABLE`` and
        ``column`` defaults to the field name.
        """
        fields = (
            Field(
                spec["name"],
                spec.get("column", spec["name"]),
                spec["type"],
                spec.get("mode", "NULLABLE"),
            )
            for spec in json.loads(schema_json)
        )
        return cls(name, layout, tuple(fields))

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.column} {field.sql_type}" for field in self.fields)


PLAY_REVIEWS = Feed(
    "play_reviews",
    "lines",
    (
        Field("reviewId", "review_id"),
        Field("userName", "user_name"),
        Field("userImage", "user_image"),
        Field("content", "review_text"),
        Field("score", "score", "INTEGER"),
        Field("thumbsUpCount", "thumbs_up_count", "INTEGER"),
        Field("reviewCreatedVersion", "app_version"),
        Field("at", "created_at", "EPOCH_SECONDS"),
        Field("replyContent", "reply_text"),
        Field("repliedAt", "replied_at", "EPOCH_SECONDS"),
        Field("dag_execution_date", "fetched_at", "EPOCH_SECONDS"),
    ),
    any_text=True,
)

IOS_REVIEWS = Feed(
    "ios_reviews",
    "table",
    (
        Field("id", "review_id"),
        Field("userName", "user_name"),
        Field("userUrl", "user_url"),
        Field("version", "app_version"),
        Field("score", "score", "INTEGER"),
        Field("title", "title"),
        Field("text", "review_text"),
        Field("url", "review_url"),
        Field("updated", "updated_at", "TIMESTAMP"),
    ),
    any_text=True,
)

PLAY_DETAILS = Feed(
    "play_details",
    "object",
    (
        Field("title", "title"),
        Field("appId", "app_id"),
        Field("url", "store_url"),
        Field("description", "description"),
        Field("descriptionHTML", "description_html"),
        Field("summary", "summary"),
        Field("summaryHTML", "summary_html"),
        Field("installs", "installs"),
        Field("minInstalls", "min_installs", "INTEGER"),
        Field("score", "score", "FLOAT"),
        Field("ratings", "ratings", "INTEGER"),
        Field("reviews", "reviews", "INTEGER"),
        Field("originalPrice", "original_price"),
        Field("sale", "is_on_sale", "BOOLEAN"),
        Field("saleText", "sale_text"),
        Field("saleTime", "sale_time"),
        Field("histogram", "histogram", "INTEGER", "REPEATED"),
        Field("price", "price", "INTEGER"),
        Field("free", "is_free", "BOOLEAN"),
        Field("currency", "currency"),
        Field("offersIAP", "offers_iap", "BOOLEAN"),
        Field("inAppProductPrice", "iap_price"),
        Field("editorsChoice", "editors_choice", "BOOLEAN"),
        Field("size", "size_text"),
        Field("androidVersion", "min_os_version"),
        Field("androidVersionText", "min_os_text"),
        Field("developer", "developer"),
        Field("developerId", "developer_slug"),
        Field("developerEmail", "developer_email"),
        Field("developerWebsite", "developer_website"),
        Field("developerAddress", "developer_address"),
        Field("privacyPolicy", "privacy_policy"),
        Field("developerInternalID", "developer_id"),
        Field("genre", "genre"),
        Field("genreId", "genre_id"),
        Field("familyGenre", "family_genre"),
        Field("familyGenreId", "family_genre_id"),
        Field("icon", "icon"),
        Field("headerImage", "header_image"),
        Field("screenshots", "screenshots", "STRING", "REPEATED"),
        Field("video", "video"),
        Field("videoImage", "video_image"),
        Field("contentRating", "content_rating"),
        Field("contentRatingDescription", "content_rating_note"),
        Field("adSupported", "ad_supported", "BOOLEAN"),
        Field("released", "released_text"),
        Field("updated", "updated_at", "EPOCH_SECONDS"),
        Field("version", "app_version"),
        Field("recentChanges", "recent_changes"),
        Field("recentChangesHTML", "recent_changes_html"),
        Field("comments", "top_comments", "STRING", "REPEATED"),
        Field("similarApps", "similar_apps", "STRING", "REPEATED"),
        Field("moreByDeveloper", "more_by_developer", "STRING", "REPEATED"),
        Field("dag_execution_date", "fetched_at", "UTC_TEXT"),
    ),
)

IOS_DETAILS = Feed(
    "ios_details",
    "object",
    (
        Field("id", "ios_app_id", "INTEGER"),
        Field("appId", "app_id"),
        Field("title", "title"),
        Field("url", "store_url"),
        Field("description", "description"),
        Field("icon", "icon"),
        Field("genres", "genres", "STRING", "REPEATED"),
        Field("genreIds", "genre_ids", "STRING", "REPEATED"),
        Field("primaryGenre", "genre"),
        Field("primaryGenreId", "genre_id", "INTEGER"),
        Field("contentRating", "content_rating"),
        Field("size", "size_text"),
        Field("requiredOsVersion", "min_os_version"),
        Field("released", "released_at", "TIMESTAMP"),
        Field("updated", "updated_at", "TIMESTAMP"),
        Field("releaseNotes", "recent_changes"),
        Field("version", "app_version"),
        Field("price", "price", "INTEGER"),
        Field("currency", "currency"),
        Field("free", "is_free", "BOOLEAN"),
        Field("developerId", "developer_id", "INTEGER"),
        Field("developer", "developer"),
        Field("developerUrl", "developer_url"),
        Field("developerWebsite", "developer_website"),
        Field("score", "score", "FLOAT"),
        Field("reviews", "reviews", "INTEGER"),
        Field("currentVersionScore", "version_score", "FLOAT"),
        Field("currentVersionReviews", "version_reviews", "INTEGER"),
        Field("screenshots", "screenshots", "STRING", "REPEATED"),
    ),
)

FEEDS = (PLAY_REVIEWS, IOS_REVIEWS, PLAY_DETAILS, IOS_DETAILS)
