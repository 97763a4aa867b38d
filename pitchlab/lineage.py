"""Run lineage: the run id and run time stamped on curated rows."""

from __future__ import annotations

import secrets
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Run:
    """Identity of one load run.

    ``tec_id`` is 20 hexadecimal characters; ``created_at`` is the run start as
    a UTC wall-clock time. Both are passed in rather than read from a clock, so
    a job that is given the same run produces the same rows.
    """

    tec_id: str
    created_at: datetime

    @staticmethod
    def start() -> "Run":
        now = datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)
        return Run(secrets.token_hex(10), now)

    def tec_id_col(self) -> Column:
        return F.lit(self.tec_id)

    def created_at_col(self) -> Column:
        # An ISO text cast to TIMESTAMP_NTZ does not depend on the session time zone.
        return F.lit(self.created_at.isoformat(sep=" ")).cast("timestamp_ntz")


# The run used by the packaged reports when the caller gives none: a fixed value,
# so that reports over the same input are identical from one execution to the next.
DEFAULT_RUN = Run("0123456789abcdef0123", datetime(2026, 6, 1, 0, 0, 0))


def stamp_lineage(df, run: Run, time_col: str = "created_at"):
    """Append the run id and run time. Players use ``tec_created_at``."""
    return df.withColumns({"tec_id": run.tec_id_col(), time_col: run.created_at_col()})
