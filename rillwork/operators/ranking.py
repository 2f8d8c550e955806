"""Top-k and ranking operators per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    collect_list,
    dense_rank,
    desc,
    explode,
    lag,
    least,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from rillwork.operators.records import merge, filter_not_null
from rillwork.operators.slicing import SLICE_COL, slice_long_groups
from rillwork.operators.tables import earliest
from rillwork.operators.totals import running, sum_of


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows per key, sorted by ``order_by``, with a 1-based rank in ``place``.

    Spark limits each task's output to ``k`` rows per key before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= k)


def top_scores(
    df: DataFrame,
    keys: Sequence[str],
    score: str,
    k: int,
    order: Sequence[str] = ("seq",),
) -> DataFrame:
    """Return the top ``k`` distinct scores per key with their ``place``, keeping the earliest row on ties."""
    deduplicated = earliest(filter_not_null(df, score), [*keys, score], order)
    return top_k(deduplicated, keys, [desc(score)], k)


def top_distinct_scores(
    df: DataFrame, keys: Sequence[str], score: str, k: int
) -> DataFrame:
    """Return the top ``k`` distinct scores per key with their ``place``, dropping all other columns.

    Join the result back to the input to get all tied rows. Ranking the input directly would send every row
    tied at a capped score to a single task.
    """
    return top_k(
        filter_not_null(df, score).select(*keys, score).distinct(),
        keys,
        [desc(score)],
        k,
    )


def score_ranks(counts: DataFrame, keys: Sequence[str], score: str) -> DataFrame:
    """Compute the ``rank`` of each distinct score per key: 1 plus the number of rows with a higher score.

    ``counts`` holds the row ``count`` per key and score. It is read more than once, so it should be persisted.
    Unlike Spark's ``rank``, this spreads a hot key across multiple tasks.
    """
    with_sort_key = counts.withColumn("_best_first", -col(score))
    cumulative = running(
        with_sort_key, keys, ["_best_first"], {"_at_least_as_high": sum_of("count")}
    )
    return cumulative.select(
        *keys, score, (col("_at_least_as_high") - col("count") + 1).alias("rank")
    )


def collect_ranked_list(fields: Sequence[str]) -> Column:
    """Aggregate the ``fields`` of a group's top-k rows into an array of structs, sorted by ``place``."""
    ranked = collect_list(struct("place", struct(*fields).alias("entry")))
    return sort_array(ranked).getField("entry")


def find_leaderboard_entries(
    df: DataFrame, key: str, score: str, k: int, start: DataFrame | None = None
) -> DataFrame:
    """Return the rows that enter their key's top ``k`` distinct scores when processed in ``seq`` order.

    Adds the ``place`` each row takes and the ``evicted_score`` it removes from a full leaderboard. ``start``
    holds the initial leaderboard scores. Skewed groups are split into slices. Each slice is seeded with the
    top-k of the preceding slices, and only the rows that qualify against that top-k are sorted.
    """
    df = filter_not_null(df, score)
    slicing = slice_long_groups(df, [key], ["seq"])
    candidates = df if start is None else merge(df, start.select(key, score), fill=True)
    group_cols = [key]
    if slicing is not None:
        group_cols.append(SLICE_COL)
        candidates = _filter_by_prior_slices_top_k(
            slicing.assign(candidates), key, score, k
        )

    leaderboard = col("_board")
    rank = sum(
        (when(leaderboard[index] > col(score), 1).otherwise(0) for index in range(k)),
        lit(1),
    )
    return (
        _with_previous_top_k(candidates, group_cols, ["seq"], score, k)
        .filter(col("seq").isNotNull() & col("_fresh").isNotNull() & (rank <= k))
        .select(
            *df.columns, rank.alias("place"), leaderboard[k - 1].alias("evicted_score")
        )
    )


def _with_previous_top_k(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[str], score: str, k: int
) -> DataFrame:
    """Add ``_board`` (the top ``k`` distinct preceding scores) and ``_fresh`` (the score, or null if a duplicate).

    After deduplication, the highest preceding score is a running maximum. Each row carries the lesser of its
    score and that maximum to the next rank, and the running maximum of those values is the second highest.
    The full top-k therefore takes ``k`` running maxima over a single sort.
    """
    is_duplicate = (
        lag(score)
        .over(Window.partitionBy(*group_cols).orderBy(score, *order))
        .eqNullSafe(col(score))
    )
    df = df.withColumn("_fresh", when(~is_duplicate, col(score)))
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank_cols = [f"_place_{rank}" for rank in range(1, k + 1)]
    carried_score = new_score = col("_fresh")
    for rank_col in rank_cols:
        df = df.withColumn(rank_col, F.max(carried_score).over(preceding_window))
        carried_score = when(
            new_score.isNotNull() & col(rank_col).isNotNull(),
            least(new_score, rank_col),
        )
    return df.withColumn("_board", array(*rank_cols)).drop(*rank_cols)


def _filter_by_prior_slices_top_k(
    df: DataFrame, key: str, score: str, k: int
) -> DataFrame:
    """Seed each slice with the top ``k`` distinct scores of the preceding slices and drop rows that can't qualify."""
    rank = dense_rank().over(Window.partitionBy(key, SLICE_COL).orderBy(desc(score)))
    slice_top_k = (
        filter_not_null(df, SLICE_COL)
        .select(key, SLICE_COL, score, rank.alias("place"))
        .filter(col("place") <= k)
        .distinct()
    )
    prior_top_k = _with_previous_top_k(
        slice_top_k, [key], [SLICE_COL, "place"], score, k
    ).filter(col("place") == 1)
    seed_scores = prior_top_k.select(
        key, SLICE_COL, explode(array_compact("_board")).alias(score)
    )
    # Safe to broadcast: there is one row per slice, and the slice count is capped regardless of input size.
    thresholds = broadcast(
        prior_top_k.select(key, SLICE_COL, col("_board")[k - 1].alias("_lowest"))
    )
    qualifies = col("_lowest").isNull() | (col(score) > col("_lowest"))
    return merge(
        df.join(thresholds, [key, SLICE_COL], "left").filter(qualifies).drop("_lowest"),
        seed_scores,
        fill=True,
    )
