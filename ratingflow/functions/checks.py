"""Validation that fails the job from inside the plan."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def fail_unless(ok: Column, message: str, detail: Column | None = None) -> Column:
    """A filter condition that is true where ``ok`` holds and fails the job elsewhere.

    Used as ``df.where(fail_unless(...))``: a filter is never pruned by the
    optimizer, unlike a validated output column that a later projection may
    drop.  A NULL ``ok`` counts as a failure.
    """
    text = F.lit(message) if detail is None else F.concat(F.lit(message + ": "), F.coalesce(detail.cast("string"), F.lit("NULL")))
    return F.when(F.coalesce(ok, F.lit(False)), F.lit(True)).otherwise(F.raise_error(text).cast("boolean"))
