"""Fault injection to simulate a node failure at a chosen step of a job."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest


@contextmanager
def stopped_at(target, method_name, only_if=lambda *args: True):
    """Patch a method to fail when ``only_if`` matches, and assert the block raises that failure."""
    original_method = getattr(target, method_name)

    def inject_failure(*args, **kwargs):
        if only_if(*args):
            raise OSError("made-up outage")
        return original_method(*args, **kwargs)

    with patch.object(target, method_name, inject_failure), pytest.raises(
        Exception, match="made-up outage"
    ):
        yield
