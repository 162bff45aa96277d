"""Nightly ETL: four cleaning steps and two loads, from raw exports to both staging tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewledger.operators.columns import create_literal_df
from crewledger.plans.absences import jobs as absences
from crewledger.plans.absences.cleaning import EXPORT_LAYOUTS
from crewledger.plans.attendance import jobs as attendance
from crewledger.sinks.store import Store
from crewledger.sources.exports import read_calendar, read_clean_attendance
from crewledger.sources.files import read_files
from crewledger.sources.filesystem import Location

log = logging.getLogger(__name__)

SUMMARY_SCHEMA = "step_no int, step string, status string, row_count bigint"


@dataclass(frozen=True)
class Locations:
    """Paths to the raw inputs. Each is a directory of files, a single file or a Parquet table.

    Attributes:
        meeting_reports: New raw meeting reports.
        calendars: Each city's calendar exports; cities may share a location.
        earlier_attendance: Clean attendance files produced outside the store, if any.
    """

    meeting_reports: str | None
    calendars: Mapping[str, str]
    earlier_attendance: str | None = None


def _input_exists(store: Store, location: str | None) -> bool:
    return location is not None and Location(store.spark, location).exists()


def _clean_attendance(store: Store, location: str | None) -> int | None:
    if not _input_exists(store, location):
        return None
    statuses = attendance.clean_report_folder(store, read_files(store.spark, location))
    return statuses.agg(F.sum("row_count")).first()[0] or 0


def _clean_city(
    store: Store, city: str, location: str | None, read: Callable[[str], DataFrame]
) -> int | None:
    if not _input_exists(store, location):
        return None
    with store.commit() as commit:
        return absences.write_clean_city(commit, read(location), city).count()


def _load_attendance(
    store: Store, location: str | None, load_time: datetime
) -> int | None:
    historical = (
        read_clean_attendance(store.spark, location)
        if _input_exists(store, location)
        else None
    )
    lines = attendance.read_clean_folder(store.snapshot(), historical)
    if lines is None:
        return None
    with store.commit() as commit:
        return attendance.load_attendance(commit, lines, load_time).row_count


def _load_absences(store: Store) -> int | None:
    cleaned = absences.read_clean_cities(store.snapshot())
    if cleaned is None:
        return None
    with store.commit() as commit:
        return absences.load_absences(commit, cleaned).row_count


def run_etl(store: Store, locations: Locations, load_time: datetime) -> DataFrame:
    """Run the six steps in order and return each step's status and output row count.

    A step is marked ``SKIPPED`` if it has no input and ``ERROR`` if it fails. In both cases its
    previous output is unchanged and the run continues. Each step commits independently, so an
    interrupted run can be safely restarted.
    """
    # Memoize the reader so that cities with the same export directory reuse one scan.
    read = cache(partial(read_calendar, store.spark))
    steps = {
        "clean_attendance": partial(
            _clean_attendance, store, locations.meeting_reports
        ),
        **{
            f"clean_absence_{city.lower()}": partial(
                _clean_city, store, city, locations.calendars.get(city), read
            )
            for city in EXPORT_LAYOUTS
        },
        "load_attendance": partial(
            _load_attendance, store, locations.earlier_attendance, load_time
        ),
        "load_absences": partial(_load_absences, store),
    }
    summary = []
    for step_no, (name, step) in enumerate(steps.items(), start=1):
        try:
            row_count = step()
            status = "SKIPPED" if row_count is None else "SUCCESS"
        except Exception:
            log.exception("step %s failed", name)
            row_count, status = None, "ERROR"
        summary.append((step_no, name, status, row_count))
    return create_literal_df(store.spark, summary, SUMMARY_SCHEMA)
