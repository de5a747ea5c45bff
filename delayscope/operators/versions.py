"""Report versions: the current row per key, duplicate audits and corrections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, key: str | Sequence[str], version: str) -> DataFrame:
    """The row with the greatest ``version`` for each ``key`` (a column or a
    list of columns).

    A first-row filter over a window per key: Spark keeps only the first row
    per key within each task before the shuffle, so copies and old versions
    met in the same task never cross the network, and after the shuffle each
    key's few rows are sorted once.  Rows sharing key and version must be
    identical (they are copies), so which of them wins does not matter.
    """
    keys = [key] if isinstance(key, str) else list(key)
    newest_first = Window.partitionBy(*keys).orderBy(F.col(version).desc())
    ranked = df.withColumn("_version_rank", F.row_number().over(newest_first))
    return ranked.where(F.col("_version_rank") == 1).drop("_version_rank")


def duplicate_audit(df: DataFrame, key: str, version: str) -> DataFrame:
    """Keys that occur in more than one row, with rows, distinct versions,
    exact copies (rows minus distinct whole rows) and the version span.

    Whole rows are grouped first (NULLs equal), which collapses copies before
    the second, per-key aggregate.
    """
    whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = whole.groupBy(key).agg(
        F.sum("_n").alias("rows"),
        F.count_distinct(version).alias("versions"),
        (F.sum("_n") - F.count(F.lit(1))).alias("exact_copies"),
        F.min(version).alias(f"first_{version}"),
        F.max(version).alias(f"last_{version}"),
    )
    return per_key.where(F.col("rows") > 1)


def applicable_corrections(current: DataFrame, corrections: DataFrame, key: str, version: str) -> DataFrame:
    """Corrections that take effect, one row per key with their net change.

    Corrections are taken in order of ``version`` then ``update_id``.  One
    applies only if its key is present and its time is strictly later than
    the row's current time; an applied correction moves the current time to
    its own.  In that order, the corrections that apply are exactly, per key,
    the first (lowest ``update_id``) at each distinct time later than the
    stored row's time, up to and including the first delete.  The net change
    per key is therefore an aggregate: a delete flag, the last non-NULL new
    value of each field and the last applied time.
    """
    stored = current.select(key, F.col(version).alias("_stored_version"))
    candidates = corrections.join(stored, key, "inner").where(F.col(version) > F.col("_stored_version"))
    first_at_time = candidates.groupBy(key, version).agg(
        F.min_by(F.struct("update_id", "action", "delay_raw", "students", "reason"), F.col("update_id")).alias("c")
    )
    applied = first_at_time.select(key, version, "c.*")
    order = F.struct(version, "update_id")

    def last_set(field: str):
        return F.max_by(F.col(field), F.when(F.col(field).isNotNull(), order))

    return applied.groupBy(key).agg(
        F.max(F.col("action") == "delete").alias("_deleted"),
        last_set("delay_raw").alias("_delay_raw"),
        last_set("students").alias("_students"),
        last_set("reason").alias("_reason"),
        F.max(version).alias("_version"),
    )


def apply_corrections(current: DataFrame, corrections: DataFrame, key: str = "report_id", version: str = "updated_at") -> DataFrame:
    """Upsert and delete ``corrections`` into ``current`` (one row per key).

    Orphan and stale corrections are ignored; updates replace ``delay_raw``,
    ``students`` and ``reason`` where they carry a value and move the row's
    time; deletes remove the row.  Applying the same corrections again
    changes nothing, because they are then no longer later than the rows.
    """
    change = applicable_corrections(current, corrections, key, version)
    merged = current.join(change, key, "left").where(~F.coalesce(F.col("_deleted"), F.lit(False)))
    replaced = {
        "delay_raw": F.coalesce(F.col("_delay_raw"), F.col("delay_raw")),
        "students": F.coalesce(F.col("_students"), F.col("students")),
        "reason": F.coalesce(F.col("_reason"), F.col("reason")),
        version: F.coalesce(F.col("_version"), F.col(version)),
    }
    return merged.withColumns(replaced).select(*current.columns)


def distinct_versions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per version key; copies sharing the key are identical."""
    return df.dropDuplicates(list(keys))
