"""DuckDB SQL fragments for UTC timestamps, shared by the reference queries used in job tests."""

EPOCH = "TIMESTAMPTZ '1970-01-01 00:00:00+00'"


def utc_day(timestamp: str) -> str:
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def utc_time(timestamp: str) -> str:
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS TIME)"


def one_am_utc(day: str) -> str:
    return f"to_timestamp(epoch({day}) + 3600)"


def in_daily_window(timestamp: str) -> str:
    return f"{utc_time(timestamp)} <= TIME '23:59:59'"
