"""Sequential version numbering for the archived releases and the live checklist."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    col,
    date_from_unix_date,
    lit,
    unix_date,
)

from taxaloom.functions.columns import bigint_array
from taxaloom.operators.schema import align_to_schema
from taxaloom.sources.workspace import Workspace

# Date of the upcoming release, used when the caller does not specify one.
RELEASE_DATE = "20260317"


def parse_release_date(date_suffix: str) -> date:
    """Parse a YYYYMMDD suffix into a date."""
    return datetime.strptime(date_suffix, "%Y%m%d").date()


@dataclass(frozen=True)
class Releases:
    """Checklist versions: snapshots numbered from 1 by archive date, followed by the live checklist."""

    archive: DataFrame
    live: DataFrame
    days: list[int]

    @classmethod
    def of(cls, workspace: Workspace) -> Releases:
        """Load the workspace's releases, collecting only the distinct archive dates to the driver."""
        archive_df = workspace.table("checklist_archive")
        day_rows = archive_df.select(unix_date("archived_on")).distinct().collect()
        return cls(
            archive_df, workspace.table("checklist"), sorted(day for (day,) in day_rows)
        )

    @property
    def live_version(self) -> int:
        """The version number of the live checklist."""
        return len(self.days) + 1

    @property
    def rows(self) -> DataFrame:
        """The union of all versions in the archive schema, plus `version_no`. Live rows have a null `archived_on`."""
        version_no = array_position(
            bigint_array(self.days), unix_date("archived_on").cast("bigint")
        )
        live_df = align_to_schema(self.live, self.archive.schema).withColumn(
            "version_no", lit(self.live_version)
        )
        return self.archive.withColumn(
            "version_no", version_no.cast("int")
        ).unionByName(live_df)

    @property
    def oldest(self) -> DataFrame:
        """The earliest archived snapshot; empty if nothing is archived."""
        return self._snapshot(min(self.days, default=0))

    @property
    def newest(self) -> DataFrame:
        """The latest archived snapshot; empty if nothing is archived."""
        return self._snapshot(max(self.days, default=0))

    def in_force_on(self, as_of_date: Column) -> Column:
        """Return `archived_on` for the release in effect on a date; null for the live checklist or a null date."""
        later_days = F.filter(
            bigint_array(self.days),
            lambda archive_day: archive_day > unix_date(as_of_date),
        )
        return date_from_unix_date(array_min(later_days).cast("int"))

    def _snapshot(self, epoch_day: int) -> DataFrame:
        return self.archive.filter(
            col("archived_on") == date_from_unix_date(lit(epoch_day))
        )
