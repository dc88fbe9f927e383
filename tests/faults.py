"""Fault injection for testing streaming job recovery."""

from pyspark.errors import StreamingQueryException

from starmart.storage.commits import CommitLog


def restart_after_every_commit(run_job, monkeypatch) -> int:
    """Crash and restart the job after each table commit until it completes.

    Return the number of restarts.
    """
    original_commit = CommitLog.commit

    def commit_and_fail(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise RuntimeError("power cut")

    with monkeypatch.context() as patch:
        patch.setattr(CommitLog, "commit", commit_and_fail)
        for restarts in range(20):
            try:
                run_job()
                return restarts
            except StreamingQueryException as error:
                assert "power cut" in str(error)
    raise AssertionError("the job keeps committing the same batch")
