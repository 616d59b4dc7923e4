"""Fault injection: fail a job after its data is written to disk but before the write is committed."""

from contextlib import contextmanager

import pytest

from tillwise.sources import files


@contextmanager
def stopping_at(path_part: str):
    """Inject a commit failure for paths containing ``path_part`` and assert that the enclosed job raises it."""
    original_publish = files.publish_text

    def publish_or_fail(spark, path, text):
        if path_part in path:
            raise OSError("stopped for the test")
        original_publish(spark, path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(files, "publish_text", publish_or_fail)
        yield
