"""Brute-force reference implementations of the operators in plain Python."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Hashable, Iterable
from itertools import combinations

import numpy as np
import xxhash


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def find_connected_components(
    nodes: Iterable[Hashable], has_edge: Callable[..., bool]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in combinations(components, 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def simhash(text: str | None) -> int:
    words = split_words(lower_ascii(text))
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in columns), 2
    )


def levenshtein(left: str, right: str) -> int:
    code_points = np.array([ord(char) for char in right])
    offsets = np.arange(len(right) + 1)
    row = offsets
    for i, char in enumerate(left, 1):
        row = np.append(
            i, np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(char)))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row[-1])


def remove_duplicate_substrings(
    texts: list[str | None], depth: int
) -> list[tuple[bytes, list[dict]]]:
    """Return the remaining bytes and the maximal removed byte ranges for each text."""
    encoded = [(text or "").encode() for text in texts]
    offsets = [range(len(data) - depth + 1) for data in encoded]
    counts = Counter(
        data[i : i + depth] for data, starts in zip(encoded, offsets) for i in starts
    )
    results = []
    for data, starts in zip(encoded, offsets):
        mask = bytearray(len(data))
        for i in starts:
            if counts[data[i : i + depth]] > 1:
                mask[i : i + depth] = b"x" * depth
        removed = [
            {"start": run.start(), "end": run.end()} for run in re.finditer(b"x+", mask)
        ]
        results.append(
            (bytes(byte for byte, masked in zip(data, mask) if not masked), removed)
        )
    return results


def compute_target_sizes(
    sizes: dict[str | None, int], weights: tuple[int, ...]
) -> dict[str | None, float]:
    """Allocate the total by weight, cap each source at 3x its size and redistribute the excess."""
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    uncapped_weights = {
        source: weights[i % len(weights)] for i, source in enumerate(sources)
    }
    capped: dict[str | None, float] = {}
    while True:
        remaining, total_weight = sum(sizes.values()) - sum(capped.values()), sum(
            uncapped_weights.values()
        )
        targets = {
            source: remaining * weight / total_weight
            for source, weight in uncapped_weights.items()
        }
        if not (
            over_cap := [
                source
                for source, target in targets.items()
                if target > 3 * sizes[source]
            ]
        ):
            return capped | targets
        for source in over_cap:
            capped[source] = 3.0 * sizes[source]
            del uncapped_weights[source]
