"""Surrogate keys and deterministic sampling, computed from each row's own values.

Each surrogate key is a hash of the natural key, so it is stable across rebuilds and fact tables
can derive it without joining to the dimension.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    base64,
    col,
    concat,
    concat_ws,
    lit,
    md5,
    replace,
    sha2,
    substring,
    unbase64,
    unhex,
)


def surrogate_key(text: Column | str) -> Column:
    """Return the SHA-512 hash of ``text`` as 88 Base64 characters, or null for null input."""
    return replace(base64(unhex(sha2(text, 512))), lit("\r\n"), lit(""))


def shorten_key(key: Column | str) -> Column:
    """Truncate a surrogate key to 144 bits, enough to distinguish keys at a fifth of the size."""
    return unbase64(substring(key, 1, 24))


def app_key(app_id: Column | str, version: Column | str) -> Column:
    """Build an app version key. Null parts are skipped, so null and empty hash differently."""
    return surrogate_key(concat_ws(", ", app_id, version))


def user_key(name: Column | str, image: Column | str) -> Column:
    """Build a user key, or return null if either the name or the image is null."""
    return surrogate_key(concat(name, image))


def random_sort_key(key_col: str, seed: int | str) -> Column:
    """Return a pseudo-random hex sort key that depends only on the key and seed."""
    return md5(concat(lit(str(seed)), col(key_col).cast("string")))


def is_holdout(key_col: str, sixteenths: int = 4) -> Column:
    """Check whether a row is in the test set. A key's assignment is stable as the data grows."""
    first_digit = substring(md5(col(key_col).cast("string")), 1, 1)
    return first_digit.isin(list("0123456789abcdef"[:sixteenths]))
