"""Export of report tables to a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def export_jdbc(reports: dict[str, DataFrame], url: str, properties: dict[str, str] | None = None,
                num_partitions: int = 8) -> None:
    """Append each report to the table of the same name; Spark creates absent tables.

    Reports are small aggregates; ``num_partitions`` bounds the number of
    concurrent database connections.
    """
    for name, df in reports.items():
        df.coalesce(num_partitions).write.jdbc(url, name, mode="append", properties=properties or {})
