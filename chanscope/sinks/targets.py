"""Write one result to several targets, computing it once."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from chanscope.session import scratch_dir
from chanscope.sinks.files import write, write_parquet


@dataclass
class TargetStatus:
    target: str
    format: str
    ok: bool
    error: str | None


def write_all(df: DataFrame, targets: list[str], fmt: str = "csv") -> list[TargetStatus]:
    """Write ``df`` to every target; a failing target is reported, not fatal.

    The result is first written to the shared checkpoint folder, so it is computed
    once however many targets there are, and every target gets the same rows.
    """
    rows = df.sparkSession.read.parquet(write_parquet(df, scratch_dir(df.sparkSession, "export")))
    statuses = []
    for target in targets:
        try:
            write(rows, target, fmt)
            statuses.append(TargetStatus(target, fmt, True, None))
        except Exception as exc:  # a target may be unreachable; the others still get the data
            statuses.append(TargetStatus(target, fmt, False, f"{type(exc).__name__}: {exc}"[:500]))
    return statuses
