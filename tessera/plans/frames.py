"""Frames that several steps of one query share."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")
_FRAMES: ContextVar[dict | None] = ContextVar("frames of the running query", default=None)


def one_call(query: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let the steps of ``query`` share frames for as long as the outermost query runs, and no longer.

    The next call reads its tables again, so it sees what has changed in them.
    """

    @wraps(query)
    def run(*args, **options) -> DataFrame:
        if _FRAMES.get() is not None:
            return query(*args, **options)
        token = _FRAMES.set({})
        try:
            return query(*args, **options)
        finally:
            _FRAMES.reset(token)

    return run


def shared_plan(spark: SparkSession, tables_dir: str, name: str, build: Callable[[], T]) -> T:
    """The frame ``name`` of the running query, built when first asked for."""
    frames = _FRAMES.get()
    if frames is None:
        return build()
    if (tables_dir, name) not in frames:
        frames[tables_dir, name] = build()
    return frames[tables_dir, name]
