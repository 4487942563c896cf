"""Appending results to an external database over JDBC."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JdbcTarget:
    """Connection to the database that receives findings and run records."""

    url: str
    findings_table: str = "findings"
    run_record_table: str = "run_record"
    properties: dict[str, str] = field(default_factory=dict)


def export_jdbc(df: DataFrame, target: JdbcTarget, table: str) -> bool:
    """Append ``df`` to ``table``; returns False (and logs) when the export fails.

    Appends are not idempotent: a run's rows carry its ``record_no`` so a repeated export can be
    identified and removed on the database side.
    """
    try:
        df.write.jdbc(target.url, table, mode="append", properties=dict(target.properties))
        return True
    except Exception as exc:
        log.warning("export to %s failed: %s", table, type(exc).__name__)
        return False


def jdbc_exporter(target: JdbcTarget) -> Callable[[DataFrame, str], bool]:
    """An export function for screening runs: appends ``findings`` or ``run_record`` rows."""
    names = {"findings": target.findings_table, "run_record": target.run_record_table}
    return lambda df, kind: export_jdbc(df, target, names[kind])
