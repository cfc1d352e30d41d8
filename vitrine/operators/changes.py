"""Change detection over keyed records arriving in order.

A record is ``new`` when its key has not been seen, ``unchanged`` when its
digest equals the digest of the key's previous record (from this run or an
earlier one) and ``updated`` otherwise.  Deletions are never detected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.operators.ids import assign_ids
from vitrine.operators.scan import with_previous


def label_changes(df: DataFrame, key: str, order: list[str], digest_col: str = "digest",
                  earlier: DataFrame | None = None) -> DataFrame:
    """Add ``change_type`` (new / updated / unchanged) to every record.

    ``earlier`` optionally holds ``(key, digest)`` of the key's last known
    record from before this input (saved state); it counts as the previous
    record of the key's first row here.
    """
    labelled = with_previous(df, key, order, [digest_col])
    prev = F.col(f"prev_{digest_col}")
    if earlier is not None:
        e = earlier.select(F.col(key), F.col(digest_col).alias("_state_digest"))
        labelled = labelled.join(e, key, "left")
        prev = F.when(F.col("_is_first"), F.col("_state_digest")).otherwise(prev)
    change = (F.when(prev.isNull(), "new")
              .when(prev == F.col(digest_col), "unchanged").otherwise("updated"))
    out = labelled.withColumn("change_type", change).drop(f"prev_{digest_col}", "_is_first")
    return out.drop("_state_digest") if earlier is not None else out


def change_log(labelled: DataFrame, run_col: str, id_col: str, order: list[str]) -> DataFrame:
    """One row per run: counts per label and the new and updated ids in
    processing order (repeats kept)."""
    key = F.struct(*[F.col(c) for c in order], F.col(id_col).alias("_id"))

    def ids(kind):
        return F.transform(F.array_sort(F.collect_list(F.when(F.col("change_type") == kind, key))),
                           lambda s: s["_id"])
    out = labelled.groupBy(run_col).agg(
        F.count_if(F.col("change_type") == "new").alias("new_count"),
        F.count_if(F.col("change_type") == "updated").alias("updated_count"),
        F.count_if(F.col("change_type") == "unchanged").alias("unchanged_count"),
        ids("new").alias("new_ids"), ids("updated").alias("updated_ids"))
    return out.select(
        F.col(run_col).cast("bigint").alias("run_id"),
        F.col("new_count").cast("bigint"), F.col("updated_count").cast("bigint"),
        F.col("unchanged_count").cast("bigint"),
        (F.col("new_count") + F.col("updated_count") + F.col("unchanged_count")).cast("bigint").alias("total_scanned"),
        "new_ids", "updated_ids")


def current_records(labelled: DataFrame, key: str, order: list[str], value_cols: list[str]) -> DataFrame:
    """Per key: the last record's values, the run of its first record and
    ``versions``, the number of new or updated records."""
    o = F.struct(*[F.col(c) for c in order])
    return labelled.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in value_cols]), o).alias("_last"),
        F.min("run_id").cast("bigint").alias("first_run"),
        F.count_if(F.col("change_type") != "unchanged").cast("bigint").alias("versions"),
    ).select(key, "_last.*", "first_run", "versions")


def apply_changes(labelled: DataFrame, key: str, order: list[str], mode: str) -> DataFrame:
    """Rows of the target after writing the new and updated records.

    ``in_place``: one row per key with its last written record, at the
    position of its first written record.  ``move_to_end``: the same record,
    at the position of the last written record.  ``append``: every written
    record.  Positions are 1-based and gap-free.
    """
    written = labelled.where(F.col("change_type") != "unchanged")
    o = F.struct(*[F.col(c) for c in order])
    if mode == "append":
        placed = written.select("*", *[F.col(c).alias(f"_pos_{i}") for i, c in enumerate(order)])
    else:
        pick = F.min(o) if mode == "in_place" else F.max(o)
        agg = written.groupBy(key).agg(F.max_by(F.struct(*[F.col(c) for c in written.columns if c != key]), o)
                                       .alias("_r"), pick.alias("_pos"))
        placed = agg.select(key, "_r.*", *[F.col("_pos")[c].alias(f"_pos_{i}") for i, c in enumerate(order)])
    pos_cols = [f"_pos_{i}" for i in range(len(order))]
    return assign_ids(placed, pos_cols, 1, "position").drop(*pos_cols)
