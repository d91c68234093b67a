"""Segment keys: which lines can be within a few edits of each other.

A line cut into ``edits + 1`` segments keeps at least one of them whole, and
almost in place, when it is edited ``edits`` times.  So two lines are worth
comparing only if a segment of the shorter one stands in the longer one near
the same place.  ``own_keys`` hashes a line's segments, ``probe_keys`` the
places where segments of lines up to ``edits`` characters shorter could be.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _segment(length: Column, i: int, parts: int) -> tuple[Column, Column]:
    """Where segment ``i`` of a line of ``length`` characters starts, and its
    length; the last segments take what does not divide evenly."""
    short, longer = F.floor(length / parts).cast("int"), (length % parts).cast("int")
    extra = F.greatest(F.lit(0), F.lit(i - parts) + longer)
    return short * i + extra, short + F.when(longer > parts - 1 - i, 1).otherwise(0)


def _key(line: Column, length: Column, i: int, parts: int, gap: int, shift: int) -> Column:
    start, size = _segment(length - gap, i, parts)
    return F.xxhash64(F.substring(line, start + shift + 1, size), length - gap, F.lit(i))


def own_keys(line: Column, length: Column, edits: int) -> list[Column]:
    return [_key(line, length, i, edits + 1, 0, 0) for i in range(edits + 1)]


def probe_keys(line: Column, length: Column, edits: int) -> list[Column]:
    """Keys of the places that ``own_keys`` does not cover.

    A segment with ``i`` others before it and ``edits - i`` after it can only
    be shifted so far that the edits on both sides still suffice."""
    return [_key(line, length, i, edits + 1, gap, shift)
            for gap in range(edits + 1) for i in range(edits + 1)
            for shift in range(max(-i, gap - edits + i), min(i, gap + edits - i) + 1)
            if gap or shift]
