"""Fault injection that fails a job after its data files are written but before they are committed."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from tallyfall.sources.folders import Folder


@contextmanager
def stop_before_commit_of(table_name: str) -> Iterator[None]:
    """Inject a commit failure for tables whose path ends in ``table_name`` and assert that the block raises it."""
    original_publish = Folder.publish_text

    def publish_or_raise(folder: Folder, name: str, text: str) -> None:
        if folder.path.endswith(f"/{table_name}/journal"):
            raise OSError("staged stop")
        original_publish(folder, name, text)

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="staged stop"
    ):
        monkeypatch.setattr(Folder, "publish_text", publish_or_raise)
        yield
