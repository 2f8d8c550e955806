"""Reject documents whose statistics are unlike those of their language and source, with built-in functions only.

Two fixed rules come first. The documents that pass them get a vector of transformed statistics, and those too far from
their cohort's robust centre (:mod:`rillwork.llm.robust_covariance`) are rejected. Texts are read once, and never
shuffled.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    explode,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    min_by,
    posexplode,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from rillwork.llm.robust_covariance import chi_square_quantile, robust_distances
from rillwork.llm.texts import NON_SPACE, let, to_valid_utf8, split_on_whitespace
from rillwork.session import materialize

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
REPEAT_WINDOW = 8

# Each coordinate, and the least standard deviation that it is given. Most documents have no symbols and no repeats at
# all, so for those the floor decides how much is tolerated.
_FEATURE_SCALE_FLOORS = {
    "ln(n_words)": 0.5,
    "ln(word_chars / n_words)": 0.06,
    "asin(sqrt(n_symbols / word_chars))": 0.03,
    "asin(sqrt(n_dup_lines / n_lines))": 0.2,
    "asin(sqrt(n_repeat_words / n_words))": 0.2,
}


@dataclass(frozen=True)
class QualityRules:
    """A document fails outright with fewer than ``min_words``, or more than ``max_repeat_percent`` repeated ones.

    Estimates rest on the most typical share ``support`` of a cohort. A document is an outlier beyond the distance
    that holds the share ``coverage`` of a normal distribution. A language and source with fewer than ``min_cohort``
    passing documents is judged with its whole language, and a language with fewer with the whole corpus.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    support: float = 0.75
    coverage: float = 0.9999
    min_cohort: int = 50


def text_statistics(text: Column) -> Column:
    """A struct of counts, all zero for a text without words.

    ``n_words`` and ``word_chars`` count the runs between ASCII white space and their code points, and ``n_symbols`` the
    characters ``#*$%&|<>``. ``n_lines`` counts the lines with a word, and ``n_dup_lines`` those equal to an earlier
    one. ``n_repeat_words`` counts the words within a run of eight that occurs more than once.
    """

    def count(parts: Column) -> Column:
        counts = {
            "n_words": size(parts.words),
            "word_chars": length(array_join(parts.words, "")),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_lines": size(parts.lines),
            "n_dup_lines": size(parts.lines) - size(array_distinct(parts.lines)),
            "n_repeat_words": when(
                size(parts.words) > REPEAT_WINDOW, _count_repeated_words(parts.words)
            ).otherwise(0),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(NON_SPACE))
    return let(
        struct(split_on_whitespace(text).alias("words"), lines.alias("lines")), count
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """``doc_id``, the ``STATISTICS``, ``base_failed``, ``kept`` and ``distance`` for every row.

    ``docs`` also has ``lang`` and ``source``, where null is a value like any other. Null and empty texts fail the
    fixed rules. Such documents have no distance and take no part in the estimates. If fewer than ``min_cohort``
    documents pass at all, nothing is estimated and they are kept.
    """
    # The cohorts that a document belongs to, the narrowest first.
    lang, source = (col(name).cast("string") for name in ("lang", "source"))
    cohorts = array(
        *(xxhash64(to_json(array(*by))) for by in ([lang, source], [lang])), lit(0)
    )
    counted = docs.select(
        "doc_id",
        cohorts.alias("cohorts"),
        inline(array(text_statistics(to_valid_utf8()))),
    )
    too_short = col("n_words") < max(rules.min_words, 1)
    repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    coordinates = {
        f"x{i}": when(~col("base_failed"), expr(value))
        for i, value in enumerate(_FEATURE_SCALE_FLOORS)
    }
    measured = materialize(
        counted.withColumn("base_failed", too_short | repetitive).withColumns(
            coordinates
        )
    )

    passing = measured.filter(~col("base_failed"))
    chosen = materialize(_select_narrowest_cohorts(passing, rules.min_cohort))
    members = passing.select(explode("cohorts").alias("cohort"), *coordinates)
    fitted_on = materialize(
        members.join(
            materialize(chosen.select("cohort").distinct()), "cohort", "left_semi"
        )
    )
    points = measured.join(chosen, "cohorts", "left")
    judged = robust_distances(
        points, fitted_on, list(_FEATURE_SCALE_FLOORS.values()), rules.support
    )

    is_outlier = col("distance") > math.sqrt(
        chi_square_quantile(rules.coverage, len(_FEATURE_SCALE_FLOORS))
    )
    kept = ~col("base_failed") & ~is_outlier.eqNullSafe(True)
    return judged.select(
        "doc_id", *STATISTICS, "base_failed", kept.alias("kept"), "distance"
    )


def _count_repeated_words(words: Column) -> Column:
    starts = sequence(lit(1), size(words) - REPEAT_WINDOW + 1)
    windows = transform(
        starts, lambda start: concat_ws(" ", F.slice(words, start, REPEAT_WINDOW))
    )

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(window: Column, place: Column) -> Column:
            return (window.text == get(ordered, place - 1).text) | (
                window.text == get(ordered, place + 1).text
            )

        return sort_array(F.filter(ordered, has_twin).start)

    def covered(firsts: Column) -> Column:
        gains = transform(
            firsts,
            lambda first, i: least(first - get(firsts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(gains, lit(0), lambda total, gain: total + gain)

    def count(texts: Column) -> Column:
        ordered = sort_array(
            transform(
                texts, lambda text, i: struct(text.alias("text"), i.alias("start"))
            )
        )
        # Most texts repeat nothing, and are spared the sorting.
        repeats = size(array_distinct(texts)) < size(texts)
        return when(repeats, let(let(ordered, repeated_starts), covered)).otherwise(0)

    return let(windows, count)


def _select_narrowest_cohorts(passing: DataFrame, min_cohort: int) -> DataFrame:
    """For each value of ``cohorts``, the first ``cohort`` in it that has enough documents."""
    options = (
        passing.groupBy("cohorts")
        .count()
        .select("*", posexplode("cohorts").alias("breadth", "cohort"))
    )
    sizes = options.groupBy("cohort").agg(F.sum("count").alias("size"))
    large = options.join(
        materialize(sizes.filter(col("size") >= min_cohort)), "cohort", "left_semi"
    )
    return large.groupBy("cohorts").agg(min_by("cohort", "breadth").alias("cohort"))
