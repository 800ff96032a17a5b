"""Working folders under the shared folder named by the session."""

from __future__ import annotations

from guichet.sources.paths import path_exists, scratch_dir, shared_dir


def test_scratch_folders_are_new_and_under_the_shared_folder(spark):
    base = shared_dir(spark)
    first, second = scratch_dir(spark, "job"), scratch_dir(spark, "job")
    assert first != second
    assert first.startswith(f"{base}/guichet/job-") and second.startswith(f"{base}/guichet/job-")
    assert not path_exists(spark, first)
