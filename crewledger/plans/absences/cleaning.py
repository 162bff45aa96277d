"""Transform calendar events into one classified absence per attendee, without shuffling."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, posexplode, split, when

from crewledger.functions.labels import classify_reason
from crewledger.functions.parsing import split_date_time, to_24h
from crewledger.functions.text import strip_text


class ExportLayout(NamedTuple):
    """The start and end column names in a city's export, and whether it uses 12-hour times."""

    start: str
    end: str
    twelve_hour: bool = False


EXPORT_LAYOUTS = {
    "Bucuresti": ExportLayout("dtstart", "dtend", twelve_hour=True),
    "Cluj": ExportLayout("sdate", "edtate"),
    "Pitesti": ExportLayout("dtstart", "dtend"),
}

ABSENCE_COLUMNS = ("name", "reason", "sdate", "shour", "edate", "ehour", "city")
POSITION_COLUMNS = ("export_file", "line_no", "piece_no")


def has_attendee() -> Column:
    """Return true for events with a non-null, non-empty ``attendee``."""
    return coalesce(col("attendee") != "", lit(False))


def get_time_columns(
    layouts: Mapping[str, ExportLayout] = EXPORT_LAYOUTS,
) -> tuple[Column, Column]:
    """Return each event's start and end columns according to its city's layout."""
    city = col("city")
    starts = (when(city == name, col(layout.start)) for name, layout in layouts.items())
    ends = (when(city == name, col(layout.end)) for name, layout in layouts.items())
    return coalesce(*starts), coalesce(*ends)


def normalize_city_time(
    time_text: Column, layouts: Mapping[str, ExportLayout] = EXPORT_LAYOUTS
) -> Column:
    """Convert a time string to 24-hour format if its city's layout uses 12-hour times."""
    is_twelve_hour = col("city").isin(
        [name for name in layouts if layouts[name].twelve_hour]
    )
    return when(is_twelve_hour, to_24h(time_text)).otherwise(time_text)


def explode_attendees(events: DataFrame, separator: str = ";") -> DataFrame:
    """Explode ``attendee`` into rows with a ``name`` and 1-based ``piece_no``, keeping empty names."""
    attendees = posexplode(split("attendee", separator)).alias("piece_no", "name")
    return events.select("*", attendees).withColumns(
        {"piece_no": col("piece_no") + 1, "name": strip_text(col("name"))}
    )


def clean_absences(
    events: DataFrame, layouts: Mapping[str, ExportLayout] = EXPORT_LAYOUTS
) -> DataFrame:
    """Return absences for the cities in ``layouts`` as strings, with their position in the export."""
    (sdate, shour), (edate, ehour) = map(split_date_time, get_time_columns(layouts))
    normalized_times = {
        name: normalize_city_time(col(name), layouts) for name in ("shour", "ehour")
    }
    return (
        events.filter(col("city").isin(*layouts) & has_attendee())
        .withColumns({"sdate": sdate, "shour": shour, "edate": edate, "ehour": ehour})
        .withColumns({**normalized_times, "reason": classify_reason(col("summary"))})
        .transform(explode_attendees)
        .select(*POSITION_COLUMNS, *ABSENCE_COLUMNS)
    )
