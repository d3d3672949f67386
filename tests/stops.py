"""Fault injection helpers that simulate a node failure before or after a table write."""

from __future__ import annotations

from unittest.mock import patch

from deedworks.sources.tables import StoredTable


class InjectedFailure(Exception):
    """Raised to simulate a job failure in tests."""


def _inject_write_failure(table_name: str, after_writing: bool):
    def wrap_write(original_write):
        def failing_write(table: StoredTable, *args):
            if not table.path.endswith(f"/{table_name}"):
                return original_write(table, *args)
            if after_writing:
                original_write(table, *args)
            raise InjectedFailure

        return failing_write

    return patch.object(StoredTable, "write", wrap_write(StoredTable.write))


def stopping_before_write(table_name: str):
    return _inject_write_failure(table_name, after_writing=False)


def stopping_after_write(table_name: str):
    return _inject_write_failure(table_name, after_writing=True)
