"""Fault injection: fail a job after it writes its data but before it commits."""

from contextlib import AbstractContextManager
from unittest import mock

from basketrank import filesystem


class Stopped(Exception):
    """A simulated cluster failure."""


def fail_before_commit(path_segment: str) -> AbstractContextManager:
    """Patch marker creation to raise ``Stopped`` for paths that include ``path_segment``."""
    original_mark = filesystem.mark

    def mark_or_fail(spark, location):
        if f"/{path_segment}/" in f"{location}/":
            raise Stopped(location)
        original_mark(spark, location)

    return mock.patch.object(filesystem, "mark", mark_or_fail)
