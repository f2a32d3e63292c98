"""What changed between two states of the curated works."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.operators.etl import build_works, dedup_works, with_work_key
from paperlake.session import stored


def works_change_feed(before: DataFrame, after: DataFrame) -> DataFrame:
    """Works added, changed or removed between two sets of unified records, the later one holding all of the earlier.

    Returns ``work_id``, ``change`` (insert, update or delete), ``changed_columns`` (of an update, in
    order of name) and ``replaced_by``: a work disappears only when another record of the same work
    is preferred to its own, and that one's work id is given. Unchanged works give no row.
    """
    old, new = (build_works(stored(dedup_works(records))) for records in (before, after))
    columns = sorted(c for c in new.columns if c != "work_id")
    both = old.select("work_id", F.struct(*columns).alias("old")).join(new.select("work_id", F.struct(*columns).alias("new")), "work_id", "full")
    differing = F.array_compact(F.array(*(F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns)))
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    changes = stored(
        both.select("work_id", change.alias("change"), differing.alias("changed_columns"), F.col("old.source_id").alias("source_id"))
        .where("change <> 'update' or size(changed_columns) > 0")
    )
    keys = stored(with_work_key(after).select("source_id", "_key").distinct())
    kept = new.select("source_id", F.col("work_id").alias("replaced_by")).join(keys, "source_id").drop("source_id")
    replaced = changes.where("change = 'delete'").select("work_id", "source_id").join(keys, "source_id").join(kept, "_key").select("work_id", "replaced_by")
    none = F.array().cast("array<string>")
    return changes.join(replaced, "work_id", "left").select(
        "work_id", "change", F.when(F.col("change") == "update", F.col("changed_columns")).otherwise(none).alias("changed_columns"), "replaced_by",
    )
