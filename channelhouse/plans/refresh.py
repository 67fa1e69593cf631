"""End-to-end refresh pipeline: land, load, rebuild, check and enrich.

Each stage is one warehouse transaction, named after the run and the stage. A stage's tables and
its completion marker are therefore committed atomically, and restarting a run under the same name
resumes from the first uncommitted stage.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelhouse.functions.times import in_utc
from channelhouse.imaging.detectors import Detector
from channelhouse.models.quality import require_passing
from channelhouse.operators.frames import union_batches
from channelhouse.plans.enrichment import enrich_store
from channelhouse.plans.landing import land_messages, store_photos
from channelhouse.plans.loading import load_lake
from channelhouse.plans.star_schema import check_warehouse, rebuild_star_schema
from channelhouse.scratch import scratch_scope
from channelhouse.sources.warehouse import Snapshot, Transaction, Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshConfig:
    """Configuration for one refresh run, identified by its ``as_of`` timestamp.

    Landing requires ``exported``, photos also require ``store_root``, and enrichment requires
    ``store_root`` and ``detector``. With ``only_new``, posts already loaded and images already
    scored are skipped. With ``fail_on_error``, a failed data quality check stops the run after the
    report is committed.
    """

    as_of: datetime
    tracked: DataFrame
    lake_root: str
    store_root: str | None = None
    exported: DataFrame | None = None
    detector: Detector | None = None
    tz: str = "UTC"
    strict: bool = False
    only_new: bool = False
    fail_on_error: bool = False


class RefreshError(RuntimeError):
    """Raised when a stage fails. ``statuses`` holds each stage's status; the cause is chained."""

    def __init__(self, stage: str, statuses: dict[str, str]):
        super().__init__(f"stage {stage} failed")
        self.statuses = statuses


def _run_land_stage(transaction: Transaction, run: RefreshConfig) -> None:
    land_messages(transaction, run.exported, run.tracked, run.lake_root)


def _run_photos_stage(transaction: Transaction, run: RefreshConfig) -> None:
    store_photos(transaction, run.exported, run.tracked, run.store_root)


def _load(transaction: Transaction, run: RefreshConfig) -> None:
    load_lake(transaction, run.lake_root, run.strict, run.only_new)


def _run_build_stage(transaction: Transaction, run: RefreshConfig) -> None:
    rebuild_star_schema(transaction, run.tracked, run.tz, run.strict)


def _run_check_stage(transaction: Transaction, run: RefreshConfig) -> None:
    check_warehouse(transaction, run.tracked, run.as_of)


def _run_enrich_stage(transaction: Transaction, run: RefreshConfig) -> None:
    enrich_store(
        transaction, run.store_root, run.detector, run.as_of, only_new=run.only_new
    )


@dataclass(frozen=True)
class _Stage:
    work: Callable[[Transaction, RefreshConfig], None]
    needs: Sequence[str] = ()


_STAGES = {
    "land": _Stage(_run_land_stage, ["exported"]),
    "photos": _Stage(_run_photos_stage, ["exported", "store_root"]),
    "load": _Stage(_load),
    "build": _Stage(_run_build_stage),
    "check": _Stage(_run_check_stage),
    "enrich": _Stage(_run_enrich_stage, ["store_root", "detector"]),
}
STAGES = tuple(_STAGES)


def refresh_warehouse(
    warehouse: Warehouse, run: RefreshConfig, stages: Sequence[str] = STAGES
) -> dict[str, str]:
    """Run the selected stages in pipeline order and return the status of each.

    The status is ``done``, or ``skipped`` if this run already committed the stage. If a stage
    fails, ``RefreshError`` reports it as ``failed`` and the later stages as ``not run``.
    """
    _require_inputs(run, stages)
    statuses = {stage: "not run" for stage in STAGES if stage in stages}
    for stage in statuses:
        transaction_name = f"refresh-{in_utc(run.as_of).isoformat()}-{stage}"
        try:
            if warehouse.has_committed(transaction_name):
                statuses[stage] = "skipped"
            else:
                with scratch_scope(), warehouse.transaction(
                    transaction_name
                ) as transaction:
                    _STAGES[stage].work(transaction, run)
                statuses[stage] = "done"
            if stage == "check" and run.fail_on_error:
                require_passing(warehouse.read("quality_report"))
        except Exception as error:
            statuses[stage] = "failed"
            raise RefreshError(stage, statuses) from error
        finally:
            logger.info("stage %s: %s", stage, statuses[stage])
    return statuses


def _require_inputs(run: RefreshConfig, stages: Sequence[str]) -> None:
    for stage in stages:
        if stage not in _STAGES:
            raise ValueError(f"unknown stage {stage}; choose from {', '.join(STAGES)}")
        missing = [name for name in _STAGES[stage].needs if getattr(run, name) is None]
        if missing:
            raise ValueError(f"stage {stage} needs {' and '.join(missing)}")


def refresh_totals(snapshot: Snapshot) -> DataFrame:
    """Return ``(measure, total)`` row counts that summarize the warehouse after a full refresh."""
    dfs_by_measure = {
        "raw_rows": snapshot.read("raw_messages"),
        "fact_rows": snapshot.read("fct_messages"),
        "channel_rows": snapshot.read("dim_channels"),
        "date_rows": snapshot.read("dim_dates"),
        "failed_checks": snapshot.read("quality_report").filter(
            F.col("status") == "fail"
        ),
        "detection_rows": snapshot.read("image_detections"),
        "failed_images": snapshot.read_last_write("failed_images"),
    }
    return union_batches(
        *[
            df.select(F.lit(measure).alias("measure"), F.count("*").alias("total"))
            for measure, df in dfs_by_measure.items()
        ]
    )
