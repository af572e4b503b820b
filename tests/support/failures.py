"""Fault injection helpers."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import pytest

_INJECTED_FAILURE_MESSAGE = "failure planted by the test"


@contextmanager
def failing(
    owner: Any,
    name: str,
    when: Callable[..., bool] = lambda *_: True,
    after: bool = False,
) -> Iterator[None]:
    """Inject a failure into ``owner.name`` and assert that the block raises it.

    ``when`` receives each call's positional arguments and selects which calls fail.
    If ``after`` is true, the original call completes before the failure is raised.
    """
    original = getattr(owner, name)

    def inject_failure(*args: Any, **kwargs: Any) -> Any:
        if not when(*args):
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError(_INJECTED_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=_INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(owner, name, inject_failure)
        yield


def corrupt_parquet_files(directory: str) -> None:
    """Corrupt the Parquet files in a directory so that any attempt to read them fails."""
    files = list(Path(directory).glob("*.parquet"))
    assert files
    for file in files:
        file.write_text("deliberately corrupted, made up for the test")
