"""Entry points for the roster."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from crewledger.operators.columns import split_by_cutoffs
from crewledger.plans.roster.validation import nullify_empty_strings
from crewledger.schemas import MENTOR_KINDS
from crewledger.sinks.store import Store
from crewledger.sources.exports import scan_roster_csv
from crewledger.sources.inputs import Inputs

DEFAULT_CUTOFFS = (datetime(2025, 7, 1),)


def scan_roster_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw rows of the roster files in the inbox, for inspection before an import."""
    return scan_roster_csv(Inputs(spark, data_dir).inbox("roster"))
