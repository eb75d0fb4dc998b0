"""Table contract checks.

A row breaks the contract when a required column is NULL or, for text, empty.
Accepted and rejected rows are two filters over the input, so checking adds no
shuffle; rejected rows carry the names of the broken columns as an array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..schemas import TableContract

REASONS = "reasons"


def _broken(df: DataFrame, name: str) -> Column:
    column = F.col(name)
    if isinstance(df.schema[name].dataType, StringType):
        return column.isNull() | (column == "")
    return column.isNull()


def reasons(df: DataFrame, contract: TableContract) -> Column:
    """Array of the broken required columns of a row, in contract order (empty if none)."""
    checks = [F.when(_broken(df, name), F.lit(name)) for name in contract.required]
    if not checks:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*checks))


def accepts(df: DataFrame, contract: TableContract) -> Column:
    """True for rows that break no rule."""
    ok = F.lit(True)
    for name in contract.required:
        ok = ok & ~_broken(df, name)
    return ok


def enforce_contract(df: DataFrame, contract: TableContract) -> DataFrame:
    """Rows that break no rule, unchanged."""
    return df.where(accepts(df, contract))


def contract_rejects(df: DataFrame, contract: TableContract) -> DataFrame:
    """Rows that break at least one rule, unchanged, with the ``reasons`` array."""
    return df.where(~accepts(df, contract)).withColumn(REASONS, reasons(df, contract))


def split_by_contract(df: DataFrame, contract: TableContract) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected-with-reasons); together they hold every input row once."""
    return enforce_contract(df, contract), contract_rejects(df, contract)


def require_contract(df: DataFrame, contract: TableContract) -> DataFrame:
    """The input unchanged, guarded so that the first bad row fails the whole job.

    The guard is evaluated with the rest of the stage: a write of the result
    aborts through the output committer and leaves no files behind, and the error
    names the broken column. It stands in a filter, for steps that read no column,
    and on every column, so that a later filter or join on one cannot remove a bad
    row before the guard has seen it.
    """
    first_broken = F.coalesce(*[F.when(_broken(df, n), F.lit(n)) for n in contract.required], F.lit(None))
    message = F.concat(
        F.lit(f"contract violation in table '{contract.name}': required column '"),
        first_broken,
        F.lit("' is NULL or empty"),
    )
    guard = F.when(first_broken.isNotNull(), F.raise_error(message)).otherwise(F.lit(True))
    return df.where(guard.cast("boolean")).select(*[F.when(guard, F.col(c)).alias(c) for c in df.columns])
