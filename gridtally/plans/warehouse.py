"""The daily pipeline from the stage to the published rollup.

    stage --load_new_files--> raw --append_new_facts--> facts --publish_rollup--> rollup

Each step derives its pending work from persisted state only and commits atomically, so it can be rerun
after a success or failure without data loss or duplicates. Run one job at a time per warehouse.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, size

from gridtally.filesystems import Folder
from gridtally.functions.dates import utc_literal
from gridtally.functions.json_values import try_parse_variant
from gridtally.operators.documents import explode_documents, parse_files
from gridtally.operators.records import (
    BAD_RECORD_SCHEMA,
    bad_records,
    cast_documents,
    cast_raw,
    select_valid_facts,
)
from gridtally.operators.rollup import rollup_to_facts, monthly_rollup, published_order
from gridtally.schemas import (
    FIELDS,
    RAW_SCHEMA,
    ROLLUP_SCHEMA,
    WAREHOUSE_FOLDERS,
    Field,
    fact_schema,
)
from gridtally.session import cached, reading_facts
from gridtally.sinks.table import Grain, SourceOffset, TimePartitioning, Table
from gridtally.sources.stage import Stage, list_files, read_files
from gridtally.streaming.runner import StreamJob

log = logging.getLogger(__name__)

# Refresh status messages.
UPDATED = "All tables updated"
UNCHANGED = "Nothing to refresh"

BAD_FILE_SCHEMA = "file_name string, modified_at timestamp_ntz, reason string"
LEDGER_SCHEMA = "file_name string, empty_as_of timestamp_ntz"

# Offset key that corrections use to record that the facts reflect the raw table up to a given version.
RAW_VERSION = "raw version"

_FACTS = "facts"
_LOADS = "loads"


@dataclass(frozen=True)
class RefreshResult:
    """The outcome of a refresh."""

    new_documents: int
    refreshed: bool

    @property
    def status(self) -> str:
        return UPDATED if self.refreshed else UNCHANGED


class Warehouse:
    """The tables under ``root``, each created on first write.

    ``fields`` maps record keys to fact columns. ``grain`` is the fact table's partition granularity; use
    ``"day"`` when rewriting a month to correct one day is too expensive. With ``file_lineage``, each fact
    includes its source file name.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        fields: Sequence[Field] = FIELDS,
        grain: Grain = "month",
        file_lineage: bool = False,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.fields = tuple(fields)
        self.grain = grain
        self.raw = self.table(WAREHOUSE_FOLDERS["raw_documents"], RAW_SCHEMA)
        self.facts = self.table(
            WAREHOUSE_FOLDERS["generation_facts"],
            fact_schema(fields, file_lineage),
            TimePartitioning("period", grain),
        )
        self.rollup = self.table("monthly_rollup", ROLLUP_SCHEMA)
        self.bad_files = self.table("quarantine/files", BAD_FILE_SCHEMA)
        self.bad_records = self.table("quarantine/records", BAD_RECORD_SCHEMA)
        # Tracks loaded and empty files, so that a load need not scan the raw table or reopen them.
        self.ledger = self.table("ledger", LEDGER_SCHEMA)
        self._progress = Folder(spark, f"{self.root}/checkpoints")

    def table(
        self, name: str, schema: str, partitioning: TimePartitioning | None = None
    ) -> Table:
        return Table(self.spark, f"{self.root}/{name}", schema, partitioning)

    def load_and_refresh(self, stage: Stage) -> RefreshResult:
        """Run the daily job: load new files, then refresh."""
        self.load_new_files(stage)
        return self.refresh()

    def refresh(self) -> RefreshResult:
        """Append facts from pending raw rows, then replace the rollup. Writes nothing if both are up to date."""
        new_documents = self.append_new_facts()
        result = RefreshResult(new_documents, self.publish_rollup())
        log.info("%s (%d new documents)", result.status, new_documents)
        return result

    def load_new_files(self, stage: Stage, loaded_at: datetime | None = None) -> bool:
        """Append documents from staged files whose paths are not in the raw table; return whether any were loaded.

        File age is ignored, and a loaded file is not reloaded if it is rewritten. Malformed files are
        quarantined. Malformed and empty files are retried only after they have been modified.
        """
        ledger_version = self._ledger_version()
        known_files = self.ledger.read().union(self._raw_names_since(ledger_version))
        files_to_skip = known_files.union(self.bad_files.read().drop("reason")).toDF(
            "name", "as_of"
        )
        is_same_file = expr(
            "file_name = name AND (as_of IS NULL OR as_of = modified_at)"
        )
        files = read_files(
            list_files(self.spark, stage).join(files_to_skip, is_same_file, "anti"),
            stage,
        )
        if files is None:
            self._update_ledger(ledger_version)
            return False

        with cached(parse_files(files)) as parsed:
            sizes = size("documents")
            is_valid = col("reason").isNull()
            is_empty = is_valid & (sizes == 0)
            n_malformed, n_empty, n_docs = parsed.agg(
                count("reason"), count_if(is_empty), F.sum(sizes)
            ).first()
            if n_malformed:
                log.warning(
                    "%d malformed files go to %s", n_malformed, self.bad_files.path
                )
                self.bad_files.append(parsed.filter(~is_valid).hint("rebalance"))
            if n_docs:
                offset = SourceOffset(_LOADS, (self.raw.position(_LOADS) or 0) + 1)
                self.raw.append(
                    explode_documents(parsed).withColumn(
                        "loaded_at", utc_literal(loaded_at)
                    ),
                    offset,
                )
                log.info("loaded %d documents", n_docs)
            self._update_ledger(
                ledger_version, parsed.filter(is_empty) if n_empty else None
            )
        return bool(n_docs)

    def append_new_facts(self) -> int:
        """Append facts from pending raw rows and quarantine bad records; return the number of raw rows consumed."""
        return self.consume_raw(
            lambda raw, offset: self.append_records(self.cast_pending(raw), offset)
        )

    def cast_pending(self, raw: DataFrame) -> DataFrame:
        """Flatten and cast pending raw rows. JSON is revalidated only if some rows bypassed ``load_new_files``."""
        start_version = self.consumed_version()
        end_version = self.raw.version
        n_loads = (self.raw.position(_LOADS, end_version) or 0) - (
            self.raw.position(_LOADS, start_version) or 0
        )
        return (cast_documents if n_loads == end_version - start_version else cast_raw)(
            raw, self.fields
        )

    def append_records(self, typed_records: DataFrame, offset: SourceOffset) -> None:
        """Append valid records to the fact table and quarantine bad ones, unless ``offset`` was already applied."""
        with cached(typed_records) as records:
            self.facts.append(select_valid_facts(records), offset)
            self.bad_records.append(bad_records(records).hint("rebalance"), offset)

    def import_facts(self, paths: Sequence[str]) -> None:
        """Append historical facts from Parquet. A missing ``loaded_at`` column defaults to the current time."""
        history = self.spark.read.parquet(*paths)
        with reading_facts(self.spark):
            if "loaded_at" in history.columns:
                self.facts.append_files(paths)
            else:
                self.facts.append(history.withColumn("loaded_at", utc_literal()))

    def has_pending_rows(self) -> bool:
        """Return whether the raw table has unconsumed appends, without reading or listing data files."""
        return self.raw.version > self.consumed_version()

    def consume_raw(self, sink: Callable[[DataFrame, SourceOffset], None]) -> int:
        """Pass unconsumed raw rows to ``sink``, and return the row count.

        The raw table is read as a stream of inserts. The offset advances only when ``sink`` succeeds.
        """
        if not self.has_pending_rows():
            return 0
        version = self.raw.version
        n_pending = self.raw.added_since(self.consumed_version()).count()
        if n_pending:
            self._note_progress("offered", version)
            StreamJob(
                "raw",
                self.raw.read_stream(self._corrected_to()),
                sink,
                f"{self.root}/checkpoints/raw",
            ).drain()
        self._note_progress("consumed", version)
        return n_pending

    def consumed_version(self) -> int:
        """Return the latest raw table version processed into facts. It lags after an interrupted refresh."""
        return max(self._noted_progress("consumed"), self._corrected_to())

    def finish_interrupted_refresh(self) -> None:
        """Complete any interrupted refresh, so that the fact table has no rows beyond ``consumed_version``."""
        if self._noted_progress("offered") > self.consumed_version():
            self.append_new_facts()

    def publish_rollup(
        self, build_rollup: Callable[[DataFrame], DataFrame] = monthly_rollup
    ) -> bool:
        """Republish the rollup of the full fact table if the facts have changed; return whether they had.

        The rollup records the fact table version it reflects, so the next call retries a failed rebuild even
        without new data, and the old rollup stays readable until then. If facts were only appended, they are
        combined with the existing totals, so a daily run does not rescan the history.
        ``build_rollup`` may wrap ``monthly_rollup``, for example with a validation that blocks publishing.
        """
        version = self.facts.version
        published_version = self.rollup.position(_FACTS) or 0
        if version == published_version:
            return False
        if published_version and self.facts.only_grew_since(published_version):
            existing_totals = rollup_to_facts(self.rollup.read())
            facts = (
                self.facts.added_since(published_version)
                .select(existing_totals.columns)
                .union(existing_totals)
            )
        else:
            facts = self.facts.read(version)
        with reading_facts(self.spark):
            return self.rollup.replace(
                build_rollup(facts), SourceOffset(_FACTS, version)
            )

    def create_views(self) -> None:
        """Register current table snapshots as temp views, with raw documents as variants and the rollup sorted."""
        views = {
            "raw_documents": self.raw.read().withColumn(
                "json_data", try_parse_variant(col("json_data"))
            ),
            "generation_facts": self.facts.read(),
            "monthly_rollup": self.rollup.read().orderBy(published_order()),
            "bad_files": self.bad_files.read(),
            "bad_records": self.bad_records.read(),
        }
        for name, df in views.items():
            df.createOrReplaceTempView(name)

    def _raw_names_since(self, version: int) -> DataFrame:
        return (
            self.raw.added_since(version)
            .select("file_name", lit(None).alias("empty_as_of"))
            .distinct()
        )

    def _ledger_version(self) -> int:
        """Return the raw table version the ledger covers, first rebuilding the ledger if raw rows were deleted."""
        if not self.raw.only_grew_since(self.ledger.position(RAW_VERSION) or 0):
            self.ledger.replace(
                self._raw_names_since(0), SourceOffset(RAW_VERSION, self.raw.version)
            )
        return self.ledger.position(RAW_VERSION) or 0

    def _update_ledger(
        self, ledger_version: int, empty_files: DataFrame | None = None
    ) -> None:
        """Record empty files and files loaded after ``ledger_version``. If interrupted, the next load catches up."""
        version = self.raw.version
        entries = self._raw_names_since(ledger_version)
        if empty_files is not None:
            entries = entries.union(empty_files.select("file_name", "modified_at"))
        if version > ledger_version or empty_files is not None:
            self.ledger.append(
                entries,
                (
                    SourceOffset(RAW_VERSION, version)
                    if version > ledger_version
                    else None
                ),
            )

    def _corrected_to(self) -> int:
        return max(table.position(RAW_VERSION) or 0 for table in (self.raw, self.facts))

    def _note_progress(self, step: str, version: int) -> None:
        if version > self._noted_progress(step):
            self._progress.write_text(f"{step}/{version:010d}", "")

    def _noted_progress(self, step: str) -> int:
        return int(
            (self._progress.last_name(f"{step}/[0-9]*") or "0").removeprefix(f"{step}/")
        )
