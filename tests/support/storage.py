"""Helpers for inspecting data files and injecting job failures."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import pytest


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


def to_local_path(path: str) -> Path:
    """Convert a `file:` URI to a local path."""
    return Path(path.removeprefix("file:"))


def list_data_files(path: str) -> list[Path]:
    """List a table's Parquet files, sorted by path. Spark generates new names on each write."""
    return sorted(to_local_path(path).rglob("*.parquet"))


@contextmanager
def stopped_at(
    owner: Any, method: str, when: Callable[..., bool], after: bool = False
) -> Iterator:
    """Inject and expect a crash before (or `after`) the first `method` call matching `when`."""
    original_method = getattr(owner, method)

    def crash_on_match(*args: Any, **kwargs: Any) -> Any:
        if not when(*args):
            return original_method(*args, **kwargs)
        if after:
            original_method(*args, **kwargs)
        raise SimulatedCrash("simulated stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        patch.setattr(owner, method, crash_on_match)
        yield
