"""Removing byte ranges from texts."""

from __future__ import annotations

import numpy as np


def merge(spans: np.ndarray) -> np.ndarray:
    """Sorted, disjoint ranges that cover what ``spans`` (rows of start, end) cover; touching ones join."""
    if not len(spans):
        return spans.reshape(0, 2)
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1])
    first = np.r_[True, spans[1:, 0] > reach[:-1]]
    return np.stack([spans[first, 0], reach[np.r_[first[1:], True]]], axis=1)


def without(text: bytes, spans: np.ndarray) -> bytes:
    """``text`` without the given sorted, disjoint ranges."""
    starts, ends = [0, *spans[:, 1].tolist()], [*spans[:, 0].tolist(), len(text)]
    return b"".join(text[a:b] for a, b in zip(starts, ends))


def whole_characters(text: bytes, spans: np.ndarray) -> np.ndarray:
    """The ranges shrunk to whole UTF-8 characters, so that the rest is still valid text."""
    out = []
    for a, b in spans.tolist():
        while a < b and text[a] & 0xC0 == 0x80:
            a += 1
        while b > a and b < len(text) and text[b] & 0xC0 == 0x80:
            b -= 1
        if a < b:
            out.append((a, b))
    return np.array(out, dtype=np.int64).reshape(-1, 2)
