"""Run the batch jobs in dependency order, with support for resuming an interrupted run."""

import logging
import uuid
from collections.abc import Callable, Collection
from functools import partial

from starmart.errors import JobFailedError
from starmart.plans.outputs import Outputs
from starmart.repurchase.training import train_and_select
from starmart.session import run_concurrently
from starmart.sources.extract import Source
from starmart.storage.commits import CommitLog
from starmart.warehouse import model
from starmart.warehouse.loads import initialize, load
from starmart.warehouse.model import WarehouseTable
from starmart.warehouse.slice import publish_slice

log = logging.getLogger(__name__)

Job = Callable[[Source, Outputs], None]

SLICE_JOB = "build_slice_analitico"
TRAINING_JOB = "train_and_select_model"


def load_job_name(table: WarehouseTable) -> str:
    return "init_warehouse" if table is model.DIM_TEMPO else f"load_{table.name}"


def _load(table: WarehouseTable, source: Source, outputs: Outputs) -> None:
    load(table, source, outputs.warehouse)


def _initialize(source: Source, outputs: Outputs) -> None:
    initialize(outputs.warehouse)


def _build_slice(source: Source, outputs: Outputs) -> None:
    publish_slice(outputs.warehouse, outputs.slice)


def _train(source: Source, outputs: Outputs) -> None:
    train_and_select(outputs.slice.read(), outputs.features, outputs.models)


def _loads(*tables: WarehouseTable) -> dict[str, Job]:
    return {load_job_name(table): partial(_load, table) for table in tables}


# Jobs within a stage run concurrently. Each fact load saturates the cluster, so it runs alone.
STAGES: list[dict[str, Job]] = [
    {load_job_name(model.DIM_TEMPO): _initialize},
    _loads(*(table for table in model.SOURCED_DIMENSIONS if not table.foreign_keys)),
    _loads(*(table for table in model.SOURCED_DIMENSIONS if table.foreign_keys)),
    *(_loads(fact) for fact in model.FACTS),
    {SLICE_JOB: _build_slice},
    {TRAINING_JOB: _train},
]
JOB_NAMES = tuple(name for stage in STAGES for name in stage)


class JobRunLog:
    """Persistent log of a run's completed jobs and the attempt in which each completed."""

    def __init__(self, outputs: Outputs, run_id: str):
        self._folder = outputs.folder / "runs" / run_id

    def begin_attempt(self) -> int:
        attempt_log = CommitLog(self._folder)
        last_commit = attempt_log.latest()
        attempt_log.commit({}, after=last_commit)
        return last_commit.number + 1

    def record(self, job_name: str, attempt: int) -> None:
        job_log = CommitLog(self._folder / job_name)
        job_log.commit({"attempt": attempt}, after=job_log.latest())

    def finished_in(self, job_name: str) -> int | None:
        return CommitLog(self._folder / job_name).latest().content.get("attempt")


def run_jobs(
    source: Source,
    outputs: Outputs,
    job_names: Collection[str] = JOB_NAMES,
    run_id: str | None = None,
) -> None:
    """Run the named jobs in dependency order, each reading the persisted upstream outputs.

    The sources are validated first, and a failure aborts all later stages. Rerunning with the same
    `run_id` skips completed jobs. A job that committed but was not yet logged as complete runs
    again, which is safe because jobs are idempotent.
    """
    if unknown_jobs := sorted(set(job_names) - set(JOB_NAMES)):
        raise ValueError(f"unknown jobs {unknown_jobs}; choose from {JOB_NAMES}")
    source.check()
    run_id = run_id or uuid.uuid4().hex
    run_log = JobRunLog(outputs, run_id)
    attempt = run_log.begin_attempt()
    log.info("run %s, attempt %d", run_id, attempt)

    def run_job(named_job: tuple[str, Job]) -> None:
        name, job = named_job
        if run_log.finished_in(name):
            log.info("%s has already finished", name)
            return
        try:
            job(source, outputs)
        except Exception as error:
            raise JobFailedError(f"{name} failed in run {run_id}: {error}") from error
        run_log.record(name, attempt)

    for stage in STAGES:
        run_concurrently(
            source.spark,
            run_job,
            [item for item in stage.items() if item[0] in job_names],
        )
