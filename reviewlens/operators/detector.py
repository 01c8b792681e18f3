"""Run a user-supplied refactoring detector over a work queue, with resume support."""

import logging
import math
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import sandbox
from reviewlens.operators.detections import with_document
from reviewlens.operators.ranking import with_position
from reviewlens.operators.sandbox import Detector, Sandbox
from reviewlens.sources.scratch import materialize_as_table
from reviewlens.sources.stored import AppendTable

log = logging.getLogger(__name__)

# Pickle the sandbox module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sandbox)

_INITIAL_CALLS_PER_WORKER = 5
# Oversubscribe each wave relative to the last wave's throughput so workers stay busy until the
# deadline. Cap growth so a few fast calls do not trigger a scan of the whole queue.
_OVERSUBSCRIPTION_FACTOR = 1.5
_MAX_WAVE_GROWTH = 50
# Documents can be large, so limit how many a task holds in memory.
_DOCUMENTS_PER_BATCH = 256
_OUTCOME_SCHEMA = (
    "status string, n_refactorings long, content string, finished_at timestamp, run string, "
    "turn long"
)


@dataclass(frozen=True)
class DetectorLimits:
    """Per-call timeout, maximum concurrent calls and save interval. Durations are in seconds."""

    timeout: float
    concurrency: int = 8
    save_interval: float = 300.0


class WorkQueue:
    """A materialized queue that assigns rows round-robin to workers (lanes) by offset (``turn``).

    Files are sorted by offset, so each wave scans only the range from the workers' current offsets
    to the end of that wave.
    """

    def __init__(self, work_items: DataFrame, keys: Sequence[str], n_lanes: int):
        # Order is arbitrary, so sort by hash and number rows within partitions to avoid a shuffle.
        numbered = with_position(
            work_items.sortWithinPartitions(F.xxhash64(*keys)), [F.lit(None)]
        )
        queued_items = numbered.select(
            *work_items.columns, (F.col("position") - 1).alias("turn")
        )
        self._rows = materialize_as_table(queued_items)
        self._next_turns = list(range(n_lanes))
        self._lane = (F.col("turn") % n_lanes).cast("int")
        self.n_rows = self._rows.count()
        self.n_done = 0
        self.furthest_step = 0

    def next_wave(self, calls_per_worker: int) -> DataFrame:
        """Return each worker's next rows in offset order, with one partition per worker."""
        n_lanes = len(self._next_turns)
        offsets = self._next_turns
        span = n_lanes * (calls_per_worker - 1)
        worker_offset = F.lit(offsets)[self._lane]
        candidates = self._rows.where(
            F.col("turn").between(min(offsets), max(offsets) + span)
        )
        wave = candidates.where(
            F.col("turn").between(worker_offset, worker_offset.cast("long") + span)
        )
        return wave.repartitionById(n_lanes, self._lane).sortWithinPartitions("turn")

    def advance(self, saved_attempts: DataFrame) -> None:
        """Advance each worker's offset past its saved attempts."""
        counts_by_worker = dict(saved_attempts.groupBy(self._lane).count().collect())
        for worker_id, n_saved in counts_by_worker.items():
            self._next_turns[worker_id] += n_saved * len(self._next_turns)
        self.n_done += sum(counts_by_worker.values())
        self.furthest_step = max(counts_by_worker.values())


def run_detector(
    work_items: DataFrame,
    keys: Sequence[str],
    target_col: str,
    detector: Detector,
    attempts_dir: str,
    limits: DetectorLimits,
    unique_keys: bool = False,
) -> DataFrame:
    """Call ``detector(full_name, target)`` for each work item with no saved successful attempt.

    Returns the work items with ``status`` (``detected``, ``error`` or ``timeout``),
    ``n_refactorings`` and ``content`` (the document text or failure reason). Rows with a null key
    are dropped. Set ``unique_keys`` if ``keys`` uniquely identify each item; a run with no previous
    attempts can then skip joining the results back to the input.

    Attempts are saved after each wave of calls. A wave stops starting calls after ``save_interval``
    and leaves unprocessed items queued, so an interruption loses at most one interval of work plus
    one call. The next run processes only items that have not succeeded. Spark may retry a lost
    task, so the detector must be idempotent; each result is saved only once.
    """
    attempts = AppendTable(
        work_items.sparkSession,
        attempts_dir,
        f"{work_items.schema.toDDL()}, {_OUTCOME_SCHEMA}",
    )
    is_first_run = attempts.folder.current() is None
    succeeded = F.col("status") == "detected"
    run_id = uuid.uuid4().hex
    audit_cols = {"finished_at": F.current_timestamp(), "run": F.lit(run_id)}

    pending = work_items.join(attempts.read().where(succeeded), list(keys), "left_anti")
    queue = WorkQueue(pending, keys, limits.concurrency)
    calls_per_worker = _INITIAL_CALLS_PER_WORKER
    while queue.n_done < queue.n_rows:
        start_time = time.monotonic()
        write_number = attempts.folder.next_number()
        results = _invoke_detector(
            queue.next_wave(calls_per_worker), target_col, detector, limits
        )
        attempts.append(results.withColumns(audit_cols))
        queue.advance(attempts.rows_of_write(write_number))
        log.info("Detector calls saved: %d of %d", queue.n_done, queue.n_rows)
        elapsed = time.monotonic() - start_time
        growth = min(
            _MAX_WAVE_GROWTH, _OVERSUBSCRIPTION_FACTOR * limits.save_interval / elapsed
        )
        calls_per_worker = math.ceil(queue.furthest_step * growth)

    current_attempts = attempts.read().where(succeeded | (F.col("run") == run_id))
    result_cols = ("status", "n_refactorings", "content")
    if unique_keys and is_first_run:
        # Attempts map one-to-one to work items here, so no join is needed.
        return current_attempts.dropna(subset=list(keys)).select(
            *keys, *work_items.drop(*keys).columns, *result_cols
        )
    return work_items.join(current_attempts.select(*keys, *result_cols), list(keys))


def saved_documents(
    spark: SparkSession, attempts_dir: str, keys: str
) -> DataFrame | None:
    """Read successful attempts using the ``keys`` DDL schema, or return None if no wave is saved."""
    attempts = AppendTable(spark, attempts_dir, f"{keys}, {_OUTCOME_SCHEMA}")
    return (
        attempts.read().where("status = 'detected'")
        if attempts.folder.current()
        else None
    )


def _invoke_detector(
    wave: DataFrame, target_col: str, detector: Detector, limits: DetectorLimits
) -> DataFrame:
    """Run each partition's calls sequentially until the deadline; the first call always runs."""
    timeout = limits.timeout
    deadline = time.time() + limits.save_interval

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (pa.table(batch).to_batches(_DOCUMENTS_PER_BATCH) for batch in batches)
        with closing(Sandbox(detector, timeout)) as detector_sandbox:
            for chunk in chain.from_iterable(chunks):
                outcomes = []
                for request in zip(
                    chunk["full_name"].to_pylist(), chunk[target_col].to_pylist()
                ):
                    outcomes.append(detector_sandbox.call(*request))
                    if deadline_reached := time.time() >= deadline:
                        break
                statuses, contents = map(pa.array, zip(*outcomes))
                processed = chunk[: len(outcomes)].append_column("status", statuses)
                yield processed.append_column("content", contents)
                if deadline_reached:
                    return

    results = wave.mapInArrow(
        process_partition, f"{wave.schema.toDDL()}, status string, content string"
    )
    status_expr = "CASE WHEN status = 'detected' AND document IS NULL THEN 'error' ELSE status END"
    return with_document(results).selectExpr(
        *wave.columns, f"{status_expr} AS status", "n_refactorings", "content"
    )
