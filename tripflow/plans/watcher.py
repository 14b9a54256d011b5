"""Poll a request folder and process each version of a request file once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.polls import (
    filter_changed_files,
    dedupe_requests,
    summarize_file_versions,
    get_cursor_snapshot,
    detect_file_changes,
)
from tripflow.plans.ledger import RunLedger
from tripflow.plans.reports import Pickups, ReportStore, process_request_files
from tripflow.schemas import BIGINT, STRING, schema_of
from tripflow.session import materialize
from tripflow.sources.keyed import KeyedTable
from tripflow.sources.request_folder import list_folder, with_bodies

_CURSOR_SCHEMA = schema_of(file_name=STRING, mtime_ms=BIGINT, since_poll_no=BIGINT)


class FolderWatcher:
    """Detects new and modified request files and passes them to the ``answer`` callback.

    The ``cursor`` stores the latest listing, and the ``ledger`` records every processed version. Each batch calls
    ``answer``, then writes the ledger and finally the cursor. An interruption can at worst cause the same results
    to be written again, so ``answer`` must be idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        state_folder: str,
        answer: Callable[[DataFrame], None] | None = None,
    ) -> None:
        self.spark = spark
        self.cursor = KeyedTable(
            spark, f"{state_folder}/cursor", _CURSOR_SCHEMA, ["file_name"]
        )
        self.ledger = RunLedger(spark, f"{state_folder}/ledger")
        self._answer = answer

    def poll(self, folder: str) -> int:
        """List ``folder``, process one batch and return its poll number. Only files that need processing are read."""
        poll_no = max(self.cursor.last_step() or 0, self.ledger.last_pass() or 0) + 1
        listing = list_folder(self.spark, folder).withColumn(
            "poll_no", F.lit(poll_no).cast(BIGINT)
        )
        self._run_pass(listing, poll_no, lambda runs: with_bodies(runs, folder))
        return poll_no

    def catch_up(self, listings: DataFrame) -> None:
        """Replay recorded polls newer than the saved state, in order and as a single batch."""
        pending = _filter_after_poll(listings, self.cursor.last_step())
        (last_poll_no,) = pending.agg(F.max("poll_no")).first()
        if last_poll_no is not None:
            # Force a sort-merge join: duplicate bodies compress so well that their on-disk size could trigger a broadcast.
            bodies = pending.select("poll_no", "file_name", "body").hint("merge")
            self._run_pass(
                pending,
                last_poll_no,
                lambda runs: runs.join(bodies, ["poll_no", "file_name"]),
            )

    def _run_pass(
        self,
        listings: DataFrame,
        poll_no: int,
        add_bodies: Callable[[DataFrame], DataFrame],
    ) -> None:
        file_states = materialize(detect_file_changes(listings, self.cursor.read()))
        changes = filter_changed_files(
            _filter_after_poll(file_states, self.ledger.last_pass())
        )
        if not changes.isEmpty():
            self._run_offers(summarize_file_versions(changes), poll_no, add_bodies)
        self.cursor.replace(get_cursor_snapshot(file_states, poll_no), poll_no)

    def _run_offers(
        self,
        file_versions: DataFrame,
        poll_no: int,
        add_bodies: Callable[[DataFrame], DataFrame],
    ) -> None:
        processed_versions = self.ledger.lookup(file_versions)
        runs = add_bodies(dedupe_requests(file_versions, processed_versions))
        if self._answer is not None:
            runs = materialize(runs)
            self._answer(runs)
        self.ledger.record(
            poll_no, runs, _find_repeated_versions(processed_versions, file_versions)
        )


def create_report_watcher(
    store: ReportStore,
    read_trips: Callable[[], Pickups],
    read_zones: Callable[[], DataFrame],
) -> FolderWatcher:
    """Create a watcher that writes its reports and state to ``store``. Each batch rereads the input tables."""

    def process_batch(runs: DataFrame) -> None:
        process_request_files(store, runs, read_trips(), read_zones())

    return FolderWatcher(store.spark, store.root, process_batch)


def _find_repeated_versions(
    processed_versions: DataFrame, file_versions: DataFrame
) -> DataFrame:
    """Return restored or reverted file versions with cumulative ``times_offered``. These are not reprocessed."""
    repeated_versions = file_versions.join(
        processed_versions.toDF("run_key", "earlier"), "run_key"
    )
    return repeated_versions.withColumn(
        "times_offered", F.col("times_offered") + F.col("earlier")
    ).drop("earlier")


def _filter_after_poll(df: DataFrame, poll_no: int | None) -> DataFrame:
    return df if poll_no is None else df.filter(F.col("poll_no") > poll_no)
