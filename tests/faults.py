"""Fault injection for simulating a node failure at a chosen point in a job."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest import mock

import pytest

INJECTED_FAILURE_MESSAGE = "stopped on purpose"


@contextmanager
def stopped_at(
    owner, name: str, damage: Callable[[], None] | None = None, after=False
) -> Iterator:
    """Inject a failure at (or just ``after``) the first call to ``owner.name`` and expect it to propagate."""
    original = getattr(owner, name)

    def inject_failure(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        if damage:
            damage()
        raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    with mock.patch.object(owner, name, inject_failure), pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        yield
