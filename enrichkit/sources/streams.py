"""Locating stored tables for streaming reads."""

from __future__ import annotations


def stream_source(base_dir: str, name: str) -> str:
    """Path a file stream source can watch for table ``name``.

    A stream source takes a folder or a pattern; a pattern that fits the one
    name serves both a table stored as a folder and one stored as a file.
    """
    return f"{base_dir.rstrip('/')}/{name}.parque[t]"
