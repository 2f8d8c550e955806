"""Change data capture (CDC) operators for :meth:`Job.each_batch`. Batches must arrive in each log's order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, every, lit, when

from rillwork.functions.numbers import split_for_retraction
from rillwork.operators import validate_choice, lookups, tables
from rillwork.operators.records import merge, filter_not_null
from rillwork.operators.tables import TOMBSTONE_COL
from rillwork.operators.totals import combine_by, sum_of, total_by
from rillwork.sources.tables import KeyedTable
from rillwork.streaming.job import MicroBatch


def apply_updates(
    log_df: DataFrame, table: KeyedTable, value_cols: Sequence[str]
) -> None:
    """Apply a batch of upserts and deletes to ``table``, storing only the key columns and ``value_cols``."""
    required_cols = dict.fromkeys([*table.keys, "seq", *value_cols, TOMBSTONE_COL])
    latest_df = tables.latest_by_key(
        filter_not_null(log_df, *table.keys).select(*required_cols), table.keys
    )
    table.upsert(
        latest_df.select(*table.keys, *value_cols, TOMBSTONE_COL), deleted=TOMBSTONE_COL
    )


def changelog(
    log_df: DataFrame, table: KeyedTable, value_cols: Sequence[str]
) -> DataFrame:
    """Return the batch's changes with their ``old`` and ``new`` values, and update the current state in ``table``."""
    (key,) = table.keys
    changes_df = tables.build_changelog(
        log_df, key, value_cols, start=table.lookup(log_df)
    )
    apply_updates(log_df, table, value_cols)
    return changes_df


def asof_join(
    batch: MicroBatch,
    events_df: DataFrame,
    log_df: DataFrame,
    key: str,
    value_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Enrich each event with a struct ``output_col`` holding its key's ``value_cols`` as of the event time.

    All versions are retained, so late events still match the correct one. An event cannot match a version that arrives
    in a later batch, so the two logs should be aligned.
    """
    incoming_df, stored_df = _store_and_fetch_versions(
        batch.store(f"{output_col}-versions", [key, "record_ts"], "seq"),
        log_df,
        value_cols,
        events_df,
    )
    if stored_df is not None:
        stored_df = batch.materialize(stored_df)
    return lookups.asof_join(
        events_df, merge(incoming_df, stored_df), key, value_cols, output_col
    )


def update_history(
    batch: MicroBatch, log_df: DataFrame, history: KeyedTable, value_cols: Sequence[str]
) -> None:
    """Maintain ``history``, keyed by a key and ``valid_from``, as the :func:`tables.versions` of an unordered log.

    A late record can split or merge versions, turning earlier no-op records into changes. All records are therefore
    retained, and versions are recomputed for the keys in each batch. Only the differences are written.
    """
    key, _ = history.keys
    incoming_df, stored_df = _store_and_fetch_versions(
        batch.store("records", [key, "record_ts"], "seq"), log_df, value_cols, log_df
    )
    deduped_df = batch.materialize(
        tables.latest_by_key(merge(incoming_df, stored_df), [key, "record_ts"])
    )
    versions_df = tables.versions(deduped_df, key, value_cols)
    existing_df = history.lookup(incoming_df, [key])
    if existing_df is None:
        history.upsert(versions_df)
        return
    combined_df = merge(
        versions_df.withColumn("withdrawn", lit(False)),
        existing_df.withColumn("withdrawn", lit(True)),
    )
    counts_df = combined_df.groupBy(*versions_df.columns).agg(
        every("withdrawn").alias("withdrawn"), count("*").alias("sides")
    )
    diff_df = counts_df.filter(col("sides") == 1).drop("sides")
    history.upsert(
        tables.earliest(diff_df, history.keys, ["withdrawn"]), deleted="withdrawn"
    )


def _store_and_fetch_versions(
    store: KeyedTable, log_df: DataFrame, value_cols: Sequence[str], probe_df: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Upsert a batch's versions and return them along with the previously stored versions for keys in ``probe_df``."""
    key, _ = store.keys
    incoming_df = filter_not_null(log_df, key).select(
        *store.keys, "seq", *value_cols, TOMBSTONE_COL
    )
    stored_df = store.lookup(probe_df, [key])
    store.upsert(tables.latest_by_key(incoming_df, store.keys))
    return incoming_df, stored_df


def aggregate_changes(
    batch: MicroBatch,
    changes_df: DataFrame,
    totals_table: KeyedTable,
    group_expr: Column,
    amount_col: str,
) -> None:
    """Incrementally update each group's ``row_count`` and ``total`` of ``amount_col`` from a table's changes.

    ``changes_df`` is a :func:`changelog`, and ``group_expr`` is evaluated on its value columns. Groups that become
    empty are retained with a zero count and total.
    """
    (key,) = totals_table.keys
    deltas_df = tables.to_delta_rows(changes_df).withColumn(key, group_expr)
    exact_part, remainder = split_for_retraction(amount_col)
    delta = col("delta")
    aggregations = {
        "row_count": sum_of(delta),
        "exact_part": sum_of(when(delta > 0, exact_part).otherwise(-exact_part)),
        "remainder": sum_of(delta * remainder),
    }
    totals_df = total_by(deltas_df, [key], aggregations)
    if totals_table.exists():
        totals_df = batch.keep(totals_df)
        totals_df = combine_by(
            merge(totals_df, totals_table.lookup(totals_df).drop("total")),
            [key],
            aggregations,
        )
    adjusted_df = totals_df.withColumn(
        "remainder", when(col("row_count") > 0, col("remainder")).otherwise(0.0)
    )
    totals_table.upsert(
        adjusted_df.withColumn(
            "total", col("exact_part").cast("double") + col("remainder")
        )
    )


def foreign_key_join(
    batch: MicroBatch,
    child_log_df: DataFrame,
    parent_log_df: DataFrame,
    parent_key: str,
    view: KeyedTable,
    how: str,
) -> None:
    """Incrementally maintain ``view`` as the inner or left join of a child table to its parent on a foreign key.

    Each log has its key, ``seq``, ``tombstone`` and value columns whose names don't overlap with the other log's.
    ``view`` is keyed by the child key. Only child rows that changed, or whose parent changed, are rejoined. Child rows
    are stored by parent key first, so that every lookup uses a state table's first key column.
    """
    validate_choice("how", how, ("inner", "left"))
    (child_key,) = view.keys
    parents = batch.store("parents", [parent_key])
    child_to_parent = batch.store("parent-of", [child_key])
    children = batch.store("children", [parent_key, child_key])
    apply_updates(
        parent_log_df,
        parents,
        parent_log_df.drop(parent_key, "seq", TOMBSTONE_COL).columns,
    )

    affected_df = changed_df = batch.keep(
        tables.latest_by_key(
            filter_not_null(child_log_df, child_key), [child_key]
        ).drop("seq")
    )
    dependent_children_df = children.lookup(parent_log_df, [parent_key])
    old_mappings_df = child_to_parent.lookup(changed_df)
    child_to_parent.upsert(
        changed_df.select(*children.keys, TOMBSTONE_COL), deleted=TOMBSTONE_COL
    )
    if old_mappings_df is not None:
        old_mappings_df = old_mappings_df.join(
            changed_df, children.keys, "left_anti"
        ).withColumn(TOMBSTONE_COL, lit(True))
    children.upsert(
        filter_not_null(merge(changed_df, old_mappings_df, fill=True), parent_key),
        deleted=TOMBSTONE_COL,
    )
    if dependent_children_df is None:
        parents_df = parents.read()
    else:
        unchanged_df = dependent_children_df.join(
            changed_df, child_key, "left_anti"
        ).withColumn(TOMBSTONE_COL, lit(False))
        affected_df = batch.keep(merge(changed_df, unchanged_df))
        parents_df = parents.lookup(affected_df)

    joined_df = affected_df.join(
        parents_df.withColumn("_has_parent", lit(True)), parent_key, "left"
    )
    is_deleted = (
        col(TOMBSTONE_COL)
        if how == "left"
        else col(TOMBSTONE_COL) | col("_has_parent").isNull()
    )
    view.upsert(
        joined_df.withColumn(TOMBSTONE_COL, is_deleted).drop("_has_parent"),
        deleted=TOMBSTONE_COL,
    )
