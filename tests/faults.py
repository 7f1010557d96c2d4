"""Fault injection for simulating a job crash during a specific write."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from answerpace.sources import files


@contextmanager
def crash_before_completing(table: str):
    """Inject and expect a crash after ``table`` is written but before its completion marker is."""
    original_touch = files.touch

    def touch_or_crash(spark, path):
        if f"/{table}/" in path:
            raise OSError("simulated crash")
        original_touch(spark, path)

    expect_crash = pytest.raises(Exception, match="simulated crash")
    with patch.object(files, "touch", touch_or_crash), expect_crash:
        yield
