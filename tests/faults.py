"""Fault injection helpers that simulate an application crash at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stopping(
    owner: object, name: str, *, after: bool = False, on_call: int = 1
) -> Iterator[None]:
    """Inject a crash before (or ``after``) a call to ``owner.name``; expect the block to raise."""
    original, call_count = getattr(owner, name), 0

    def inject_crash(*args, **kwargs):
        nonlocal call_count
        call_count += 1
        if call_count != on_call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, name, inject_crash)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
