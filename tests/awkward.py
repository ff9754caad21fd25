"""Generate a small edge-case dataset in which ties and boundary values are common.

All names, texts and malformed files here are synthetic test data.
"""

from __future__ import annotations

import json
import random
from datetime import date, timedelta
from pathlib import Path

from reviewmill.sources.feeds import IOS_DETAILS, PLAY_DETAILS, Feed
from tests.support import get_column_types, utc, write_tables

APPS = ["shop", "Shop", "007", "a b/c=d%", "", "untracked"]
VERSIONS = [None, "", "1.0", "1.1", "2", "Bervariasi berdasarkan perangkat"]
DAYS = (
    "2015-06-01 2020-10-31 2020-11-01 2020-12-31 2021-01-01 2021-03-27 2021-03-28 2021-04-04 "
    "2021-09-01 2021-11-30 2021-12-01 2021-12-02 2021-12-31 2022-01-01"
).split()
TIMES_OF_DAY = [
    "00:00:00",
    "01:00:00",
    "01:00:00.000001",
    "12:30:15",
    "13:00:00",
    "23:59:59",
    "23:59:59.4",
]
WORDS = (
    "bagus Bagus BAGUS jelek lambat cepat kirim dikirim pengiriman bgs gk yang dan di a harga "
    "murah mahal"
).split()
EDGE_CASE_FRAGMENTS = [
    *("<b>", "</b>", "a<i>c", "<", ">", "<br\n>", "<a\r>", "<😀>", "<<x>>"),
    *(
        "😀",
        "👍🏽",
        "❤️",
        "⭐x",
        "café",
        "cafe\u0301",
        "İ",
        "\u212a",
        "ﬁn",
        "™",
        "ポル",
        "x_1",
        "42",
    ),
    *('"', '""', "\\", '\\"', ",", ";", "#", "\\N", "null"),
    *("\n", "\r\n", "\r", "\t", "\u00a0", "\u2028", "\u0085", " "),
]
LISTING_VALUES = {
    "string": [None, "", "x", "é😀 12+"],
    "bigint": [None, 0, 7],
    "double": [None, 4.5, 3.25],
    "boolean": [None, True, False],
    "array<string>": [None, [], ["a"], ["a", "b"], ["b", "a"]],
    "array<bigint>": [None, [1, 2]],
}
JSON_VALUES = {
    "STRING": ["x", "", 'é😀"\n'],
    "INTEGER": [0, -3, 2**40],
    "FLOAT": [4, 4.25, 1e-7],
    "BOOLEAN": [True, False],
    "EPOCH_SECONDS": [0, -1, 1_600_000_000],
    "TIMESTAMP": ["2021-01-01T23:00:00-07:00", "2021-01-01T00:00:00.5Z"],
    "UTC_TEXT": ["2021-01-01 00:42:38"],
}
INVALID_VALUES = [
    "5",
    "five",
    "",
    4.5,
    5.0,
    True,
    [1],
    {"a": 1},
    7,
    "2021-02-30T00:00:00Z",
    "2021-01-01",
]
MALFORMED_RECORDS = [
    "<html>503</html>",
    "5",
    '"text"',
    "null",
    '{"score": 5} trailing',
    "{'score': 5}",
    "{}{}",
]


class _RandomDataGenerator(random.Random):
    def moment(self, nullable: bool = True):
        if nullable and self.random() < 0.05:
            return None
        return utc(f"{self.choice(DAYS)} {self.choice(TIMES_OF_DAY)}")

    def text(self) -> str | None:
        if self.random() < 0.2:
            return self.choice([None, "", " ", "bagus", "Bagus cepat", " spaced "])
        length = self.choice([1, 2, 3, 5, 8, 12, 12, 300])
        pool = (
            [*WORDS, *self.sample(WORDS, 2) * 60]
            if length > 100
            else WORDS * 4 + EDGE_CASE_FRAGMENTS
        )
        return "".join(
            self.choice(pool) + self.choice([" "] * 6 + [""]) for _ in range(length)
        )

    def review(self) -> dict:
        return {
            "review_id": "hot" if self.random() < 0.3 else str(self.randrange(400)),
            "app_name": self.choice(["shop"] * 5 + APPS),
            "user_name": self.choice(
                [None, "", "a", "ab", "A", "é", "e\u0301", "\uffff", "😀"]
            ),
            "user_image": self.choice([None, "", "b", "bc", "c"]),
            "user_url": self.choice([None, "u"]),
            "title": self.choice([None, "", "Bagus", "jelek <"] + ["mahal"] * 4),
            "review_text": self.text(),
            "score": self.choice([None, 0, 1, 1, 2, 3, 4, 5, 5, 5, 9]),
            "thumbs_up_count": self.choice([None, 0, 3]),
            "app_version": self.choice([*VERSIONS, "unlisted"]),
            "reply_text": self.choice([None, None, "", 'terima "kasih",\n']),
            **{
                name: self.moment()
                for name in ("created_at", "updated_at", "replied_at")
            },
            "fetched_at": self.moment(nullable=False),
        }

    def reviews(self, count: int) -> list[dict]:
        rows = [self.review() for _ in range(count)]
        columns = list(rows[0])
        updated_rows = [
            row | {c: self.review()[c]}
            for row in rows[::2]
            for c in self.sample(columns, 1)
        ]
        return rows + updated_rows + rows[::10]

    def listings(self, table: str) -> list[dict]:
        rows = {}
        for _ in range(120):
            row = {
                name: (
                    self.moment()
                    if dtype == "timestamp"
                    else self.choice(LISTING_VALUES[dtype])
                )
                for name, dtype in get_column_types(table).items()
            }
            app = self.choice(APPS)
            row |= {
                "app_name": app,
                "app_id": self.choice(
                    [None, "shared", f"{table}.{app}", f"{table}.{app}"]
                ),
                "ios_app_id": self.choice([None, APPS.index(app), APPS.index(app)]),
                "app_version": self.choice(VERSIONS),
                "min_os_version": self.choice([None, "5.0", "Bervariasi"]),
                "size_text": self.choice(
                    [None, "48M", "8,2M", "8.2M", "15,M", "900k", " 12 ", "1e3"]
                ),
                "original_price": self.choice(
                    [None, "29000", "9.5", "Rp 9.000", "NaN", "1d"]
                ),
                "released_text": self.choice(
                    [
                        None,
                        "12 Agu 2014",
                        "1 Mei 2020",
                        "29 Feb 2021",
                        "12 Aug 2014",
                        "2  Des 2014",
                    ]
                ),
                "fetched_at": self.moment(nullable=False),
            }
            rows[app, row["fetched_at"]] = row
        return [*rows.values(), *list(rows.values())[::7]]

    def record(self, fields: dict[str, str], typed_fields: list[str]) -> dict:
        record = {
            name: self.choice([None, *JSON_VALUES[dtype]])
            for name, dtype in fields.items()
        }
        if self.random() < 0.3:
            record[self.choice(typed_fields)] = self.choice(INVALID_VALUES)
        record.pop(self.choice(list(record)))
        return record | {"unknown": [1]}

    def spoiled(self, text: str) -> str:
        return self.choice(
            [text] * 8
            + [text[: len(text) // 2], self.choice(MALFORMED_RECORDS), "", " \r"]
        )

    def play_review_file(self) -> str:
        timestamp_fields = dict.fromkeys(
            ["at", "repliedAt", "dag_execution_date"], "EPOCH_SECONDS"
        )
        numeric_fields = {
            "score": "INTEGER",
            "thumbsUpCount": "INTEGER",
        } | timestamp_fields
        fields = {
            "reviewId": "STRING",
            "content": "STRING",
            "userName": "INTEGER",
        } | numeric_fields
        records = (
            self.record(fields, list(numeric_fields)) for _ in range(self.randrange(6))
        )
        return self.choice(["\n", "\r\n"]).join(
            self.spoiled(json.dumps(r)) for r in records
        )

    def ios_review_file(self) -> str:
        fields = {
            "id": "STRING",
            "text": "STRING",
            "score": "INTEGER",
            "updated": "TIMESTAMP",
        }
        records = [
            self.record(fields, ["score", "updated"]) for _ in range(self.randrange(5))
        ]
        columns = {
            name: {
                str(i): record[name]
                for i, record in enumerate(records)
                if name in record
            }
            for name in [*fields, "unknown"]
        }
        document = self.choice(
            [records, records * 2 + [None, 5, "{}", {}], columns, columns]
        )
        return self.spoiled(
            json.dumps(document, indent=self.choice([None, 2]), ensure_ascii=False)
        )

    def listing_file(self, feed: Feed) -> str:
        record = {}
        for field in self.sample(feed.fields, 25):
            values = JSON_VALUES[field.type]
            record[field.name] = self.choice(
                [None, [], values] if field.repeated else [None, *values]
            )
        if self.random() < 0.4:
            record[self.choice(list(record))] = self.choice(INVALID_VALUES)
        return self.spoiled(json.dumps(record))

    def landing_files(self) -> list[dict]:
        generators = {
            "play_reviews": self.play_review_file,
            "ios_reviews": self.ios_review_file,
            "play_details": lambda: self.listing_file(PLAY_DETAILS),
            "ios_details": lambda: self.listing_file(IOS_DETAILS),
            "tweets": lambda: self.choice(["{}", " "]),
        }
        return [
            {
                "file_id": file_id,
                "feed": feed,
                "app_name": self.choice(APPS),
                "file_day": date(2021, 1, 1) + timedelta(self.choice([0, 1, 4])),
                "file_text": generators[feed](),
            }
            for file_id, feed in enumerate(list(generators) * 80)
        ]

    def vectors(self, count: int, dimensions: int) -> list[list]:
        regular = [
            [self.randint(-8, 8) / 4 for _ in range(dimensions)] for _ in range(count)
        ]
        ones = [1.0] * (dimensions - 1)
        edge_cases = [
            [0.0] * dimensions,
            ones,
            *([*ones, invalid] for invalid in (None, float("nan"), float("inf"))),
        ]
        return (
            edge_cases
            + [regular[0]] * 14
            + [[2 * value for value in regular[0]]]
            + regular
        )


def write_edge_case_tables(directory: Path, seed: int = 0) -> str:
    generator = _RandomDataGenerator(seed)
    cell_values = [
        None,
        "",
        "7",
        " 7 ",
        "+7",
        "-7",
        "7.0",
        "#REF!",
        "1" * 19,
        "7\n",
        "٧",
    ]
    calendar_rows = [
        {
            name: generator.choice(cell_values)
            for name in get_column_types("calendar_days")
        }
        | {
            "date_key": key,
            "day_serial": (date.fromisoformat(day) - date(1899, 12, 30)).days,
            "weekday_flag": generator.choice([None, "Weekday", "weekday", "Weekend"]),
        }
        for key, day in enumerate(DAYS[1:4] + DAYS[5:] + DAYS[-3:])
    ]
    clock_rows = [
        {
            name: generator.choice(cell_values)
            for name in get_column_types("clock_seconds")
        }
        | {"time_key": key, "time_id": time}
        for key, time in enumerate(
            ["00:00:00", "01:00:00", "12:30:15", "23:59:59", "23:59:59", "x"]
        )
    ]
    word_forms = {
        "stem": {
            "dikirim": "kirim",
            "pengiriman": "dikirim",
            "mahal": "yang",
            "murah": "gk",
        },
        "slang": {"bgs": "bagus", "gk": "tidak ada", "lambat": "dan", "bagus": "bgs"},
    }
    vocabulary = [
        *sorted({word.lower() for word in WORDS}),
        "😀",
        *(f"word{n}" for n in range(99)),
    ]
    return write_tables(
        directory,
        tracked_apps=[
            {"app_name": app, "play_app_id": f"play.{i}", "ios_app_id": i}
            for i, app in enumerate([*APPS[:-1], "silent"])
        ],
        play_reviews=generator.reviews(800),
        ios_reviews=generator.reviews(200),
        play_details=generator.listings("play_details"),
        ios_details=generator.listings("ios_details"),
        landing_files=generator.landing_files(),
        tagged_reviews=[
            {
                "document_no": n,
                "review_text": generator.text(),
                "topic_tag": generator.choice([None, 0, 1, 2, 3, 7]),
            }
            for n in range(-5, 150)
        ],
        calendar_days=calendar_rows,
        clock_seconds=clock_rows,
        stop_words=[
            {"word": word, "list_name": "base"}
            for word in [
                "yang",
                "dan",
                "dan",
                "Di",
                "harga murah",
            ]
        ],
        word_forms=[
            {"word": word, "kind": kind, "replacement": replacement}
            for kind, entries in word_forms.items()
            for word, replacement in entries.items()
        ],
        word_vectors=[
            {"word": w, "embedding": v}
            for w, v in zip(
                generator.sample(vocabulary, 100), generator.vectors(80, 100)
            )
        ],
        embeddings=[
            {"vec_id": n, "embedding": v}
            for n, v in enumerate([None, *generator.vectors(40, 64)])
        ],
    )
