"""Audit logging: one row for every step of a job, whether it succeeded or failed.

Rows are written directly to the file system as small JSON files, so a failure is recorded even when the
cluster can no longer run tasks.
"""

import json
import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import datetime
from itertools import count

from pyspark.sql import DataFrame

from campaignmart.sources.store import Store

AUDIT = "audit"
SUCCESS, FAILED = "SUCCESS", "FAILED"
MAX_MESSAGE_LENGTH = 2000

AUDIT_SCHEMA = """
    job string, run_time timestamp_ntz, attempt int, step_no int, step string, table_name string,
    product_name string, status string, start_date timestamp_ntz, end_date timestamp_ntz,
    number_of_records bigint, history_rows bigint, message string
"""

logger = logging.getLogger(__name__)


@dataclass
class AuditEntry:
    """Row counts and message reported by a job step."""

    product_name: str | None = None
    number_of_records: int | None = None
    history_rows: int | None = None
    message: str = "Success"


class AuditedRun:
    """A single job attempt. Attempts with the same job and run time are numbered from 1."""

    def __init__(self, store: Store, job: str, run_time: datetime):
        self._store = store
        self._job = job
        self.run_time = run_time
        self._step_no = 0
        self._attempt = next(
            n for n in count(1) if not store.files.exists(self._path(n, step_no=1))
        )

    @contextmanager
    def step(self, step_name: str, table: str) -> Iterator[AuditEntry]:
        """Audit the enclosed block as one step. Exceptions are recorded and re-raised."""
        entry = AuditEntry()
        with self._recording(step_name, table, [entry]):
            yield entry

    @contextmanager
    def product_step(
        self, step_name: str, table: str, products: Sequence[str]
    ) -> Iterator[list[AuditEntry]]:
        """Audit a step that processes several products at once, writing one row per product."""
        entries = [AuditEntry(product) for product in products]
        with self._recording(step_name, table, entries):
            yield entries

    @contextmanager
    def _recording(
        self, step_name: str, table: str, entries: list[AuditEntry]
    ) -> Iterator[None]:
        self._step_no += 1
        step_fields = {
            "job": self._job,
            "run_time": self.run_time.isoformat(),
            "attempt": self._attempt,
            "step_no": self._step_no,
            "step": step_name,
            "table_name": table,
            "status": SUCCESS,
        }
        start = datetime.now()
        try:
            yield
        except BaseException as error:
            step_fields.update(
                status=FAILED,
                number_of_records=None,
                message=f"{type(error).__name__}: {error}",
            )
            raise
        finally:
            step_fields.update(
                start_date=start.isoformat(),
                end_date=max(start, datetime.now()).isoformat(),
            )
            rows = (asdict(entry) | step_fields for entry in entries)
            lines = (
                json.dumps(row | {"message": row["message"][:MAX_MESSAGE_LENGTH]})
                for row in rows
            )
            self._store.files.create_text(
                self._path(self._attempt, self._step_no), "\n".join(lines)
            )

    def _path(self, attempt: int, step_no: int) -> str:
        file_name = (
            f"{self._job}-{self.run_time:%Y%m%dT%H%M%S%f}-{attempt}-{step_no}.json"
        )
        return f"{self._store.root}/{AUDIT}/{file_name}"


def record_product_counts(
    entries: Sequence[AuditEntry], counts_df: DataFrame, message: str
) -> None:
    """Set the message and record count on each product's audit entry, using ``counts_df`` (product, row count).

    ``Observation`` is not used for the counts: in Spark 4.1, it leaves the session unable to apply MLlib models.
    """
    counts_by_product = dict(counts_df.collect())
    for entry in entries:
        entry.number_of_records, entry.message = (
            counts_by_product.get(entry.product_name, 0),
            message,
        )


def read_audit(store: Store) -> DataFrame:
    """Read the audit rows of every job that has run against the store."""
    return store.spark.read.schema(AUDIT_SCHEMA).json(f"{store.root}/{AUDIT}")


def run_with_exit_code(job: Callable[[], object]) -> int:
    """Run a job and return an exit code for the scheduler: 0 on success, or 1 after logging the error."""
    try:
        job()
    except Exception:
        logger.exception("The job failed")
        return 1
    return 0
