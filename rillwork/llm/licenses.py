"""Detect each file's licence from its own text or the nearest ancestor's licence file, using only built-in functions.

Passages are compared with templates by the cosine similarity of their TF-IDF vectors. A term's weight is
``1 + ln(count)`` times its IDF across the licences, so a file's result doesn't depend on the rest of the corpus.
Out-of-vocabulary terms get the mean IDF of the template terms. A text's passages are its lines, paragraphs, comment
blocks and the full text, so a notice is found anywhere in the file.
"""

import math
import re
from collections import Counter
from collections.abc import Sequence
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    exists,
    explode,
    get,
    greatest,
    inline,
    lit,
    log,
    lower,
    max_by,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from rillwork.llm.license_templates import TEMPLATES
from rillwork.llm.texts import nested_literal, let, to_valid_utf8
from rillwork.session import materialize

# The licence reported for a licence file that matches no template.
UNRECOGNISED = "NOASSERTION"
# Broadcast the template postings only up to this many terms.
MAX_BROADCAST_TERMS = 1_000_000

_MIN_COMMON_TERMS = 2
_TERM_PATTERN = r"[a-z0-9]+(?:\.[0-9]+)?"
_LICENSE_FILE_PATTERN = (
    r"(?i)(?:^|/)(?:(?:un)?licen[cs]e|copying)(?:[-_][^/]*|\.(?:txt|md|rst|lesser))?\z"
)
# Split into lines, into blocks at blank lines, and into paragraphs at lines that are blank or only comment markers.
_PASSAGE_BREAKS = (r"\n", r"\n[ \t\r]*+\n", r"\n[ \t\r*#/;%!=-]*+\n")


class _TfidfIndex(NamedTuple):
    idf: dict[str, float]
    unknown_idf: float
    vectors: list[dict[str, float]]


def match_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.75,
) -> DataFrame:
    """Return ``doc_id``, ``license`` and ``similarity`` for each document with a passage similar enough to a template.

    A passage matches the most similar template with which it shares at least two terms, since a single word, such as
    the German "mit", is not a licence notice. Within a document, the passage with the highest dot product with its
    template is selected, so a full licence outranks a phrase inside it. Ties go to the greater identifier. Rows with
    the same id are treated as parts of one document. Null and empty texts match nothing.
    """
    index = _build_tfidf_index(templates)
    prefilter_terms = _get_prefilter_terms(index, min_similarity)
    terms = regexp_extract_all(lower("passage"), lit(_TERM_PATTERN), 0)
    candidates = F.filter(
        array(terms),
        lambda tokens: exists(tokens, lambda term: term.isin(prefilter_terms)),
    )
    passages = array_distinct(
        concat(array("text"), *(split("text", pattern) for pattern in _PASSAGE_BREAKS))
    )
    vectors = (
        docs.select("doc_id", to_valid_utf8().alias("text"))
        .select("doc_id", explode(passages).alias("passage"))
        .select("doc_id", explode(candidates).alias("terms"))
        .select(
            "doc_id",
            xxhash64("terms").alias("passage_id"),
            inline(_tfidf_vector("terms", index, min_similarity)),
        )
        .dropDuplicates(["doc_id", "passage_id"])
    )
    term_weights = vectors.select("doc_id", "passage_id", "norm", inline("known"))
    dot_products = (
        term_weights.join(_build_postings(docs, templates, index), "term")
        .groupBy("doc_id", "passage_id", "template", "license")
        .agg(
            F.sum(col("weight") * col("template_weight")).alias("product"),
            F.max(col("norm") * col("template_norm")).alias("norms"),
            F.count("*").alias("common_terms"),
        )
        .filter(col("common_terms") >= _MIN_COMMON_TERMS)
    )
    rounded_scores = {
        "similarity": F.round(col("product") / col("norms"), 9),
        "product": F.round("product", 9),
    }
    matches = dot_products.withColumns(rounded_scores).filter(
        col("similarity") >= min_similarity
    )
    best_per_passage = matches.groupBy("doc_id", "passage_id").agg(
        F.max(struct("similarity", "product", "license")).alias("it")
    )
    best_per_doc = best_per_passage.groupBy("doc_id").agg(
        F.max(struct("it.product", "it.similarity", "it.license")).alias("it")
    )
    return best_per_doc.select("doc_id", "it.license", "it.similarity")


def scan_licenses(files: DataFrame, **match_options) -> DataFrame:
    """Return ``doc_id``, ``path``, ``license``, ``similarity``, ``origin`` and ``declared_in`` for every input row.

    ``files`` has ``doc_id``, ``path`` and ``text``. ``origin`` is ``own`` if :func:`match_licenses` found the licence
    in the file, and ``inherited`` if it comes from the licence file ``declared_in`` in the nearest directory that has
    one. Otherwise the last four columns are null. An unmatched licence file declares ``NOASSERTION``, which overrides
    licences in ancestor directories. Licence files in the same directory are ranked by similarity, then by greatest
    path. Empty path segments are ignored, and a file with a null path inherits nothing.
    """
    matches = match_licenses(files, **match_options).withColumnRenamed(
        "doc_id", "matched_id"
    )
    joined = files.select("doc_id", "path").join(
        matches, col("doc_id").eqNullSafe(col("matched_id")), "left"
    )
    is_license_file = col("path").rlike(_LICENSE_FILE_PATTERN)
    segments = array_remove(split("path", "/"), "")
    file_licenses = materialize(
        joined.select(
            "doc_id",
            "path",
            coalesce("license", when(is_license_file, UNRECOGNISED)).alias("license"),
            "similarity",
            F.slice(segments, 1, greatest(size(segments) - 1, lit(0))).alias(
                "directory"
            ),
        )
    )

    declaration = struct("similarity", col("path").alias("declared_in"), "license")
    by_directory = file_licenses.filter(is_license_file).groupBy(
        col("directory").alias("ancestor")
    )
    ancestors = transform(
        sequence(lit(0), size("directory")),
        lambda depth: F.slice("directory", 1, depth),
    )
    dir_ancestors = (
        file_licenses.select("directory")
        .distinct()
        .withColumn("ancestor", explode(ancestors))
    )
    # Materialize the join inputs so Spark can split skewed partitions for directories with many files or descendants.
    candidates = dir_ancestors.join(
        materialize(by_directory.agg(F.max(declaration).alias("above"))), "ancestor"
    )
    inherited = materialize(
        candidates.groupBy("directory").agg(
            max_by("above", size("ancestor")).alias("above")
        )
    )

    has_own_license = col("license").isNotNull()
    resolved = when(has_own_license, declaration).otherwise(col("above"))
    return file_licenses.join(inherited, "directory", "left").select(
        "doc_id",
        "path",
        resolved["license"].alias("license"),
        resolved["similarity"].alias("similarity"),
        when(has_own_license, "own")
        .when(col("above").isNotNull(), "inherited")
        .alias("origin"),
        resolved["declared_in"].alias("declared_in"),
    )


def _build_tfidf_index(templates: Sequence[tuple[str, str]]) -> _TfidfIndex:
    counts = [Counter(re.findall(_TERM_PATTERN, text.lower())) for _, text in templates]
    doc_freq = Counter(
        term
        for _, term in {
            (spdx, term) for (spdx, _), tf in zip(templates, counts) for term in tf
        }
    )
    n_licenses = len({spdx for spdx, _ in templates})
    idf = {
        term: 1 + math.log((1 + n_licenses) / (1 + count))
        for term, count in sorted(doc_freq.items())
    }
    vectors = [
        {term: (1 + math.log(count)) * idf[term] for term, count in tf.items()}
        for tf in counts
    ]
    return _TfidfIndex(idf, fmean(idf[term] for tf in counts for term in tf), vectors)


def _get_prefilter_terms(index: _TfidfIndex, min_similarity: float) -> list[str]:
    """Return the prefilter terms. A passage must contain at least one of them to match any template.

    A passage's cosine similarity is at most the fraction of the template's norm covered by their shared terms. Each
    template therefore contributes its longest terms, which are the rarest in prose, until the remaining terms cannot
    reach ``min_similarity``.
    """
    selected = set()
    for vector in index.vectors:
        remaining = dict(vector)
        while remaining and math.hypot(*remaining.values()) >= (
            min_similarity - 1e-6
        ) * math.hypot(*vector.values()):
            best_term = max(
                remaining,
                key=lambda term: (
                    term in selected,
                    not term.isalpha(),
                    len(term),
                    term,
                ),
            )
            selected.add(best_term)
            del remaining[best_term]
    return sorted(selected)


def _tfidf_vector(terms: str, index: _TfidfIndex, min_similarity: float) -> Column:
    """Return a single-element array with the ``norm`` of a passage's TF-IDF vector and its ``known`` term weights.

    The array is empty if there are too few known terms, or they cover too little of the norm for ``min_similarity``.
    """
    idf = nested_literal(index.idf, "map<string,double>")

    def compute_weights(sorted_terms: Column) -> Column:
        start_markers = transform(
            sorted_terms,
            lambda term, i: when(~term.eqNullSafe(get(sorted_terms, i - 1)), i),
        )

        def build_entries(run_starts: Column) -> Column:
            def build_entry(start: Column, i: Column) -> Column:
                count = coalesce(get(run_starts, i + 1), size(sorted_terms)) - start
                term = sorted_terms[start]
                is_known = term.isin(list(index.idf))
                weight = (1 + log(count)) * when(is_known, idf[term]).otherwise(
                    index.unknown_idf
                )
                return struct(
                    when(is_known, term).alias("term"), weight.alias("weight")
                )

            return transform(run_starts, build_entry)

        return let(array_compact(start_markers), build_entries)

    def l2_norm(entries: Column) -> Column:
        return sqrt(
            aggregate(
                entries, lit(0.0), lambda acc, entry: acc + entry.weight * entry.weight
            )
        )

    def build_vector(entries: Column) -> Column:
        known = F.filter(entries, lambda entry: entry.term.isNotNull())
        return struct(l2_norm(entries).alias("norm"), known.alias("known"))

    vector = transform(array(let(sort_array(terms), compute_weights)), build_vector)
    threshold = min_similarity - 1e-6
    return F.filter(
        vector,
        lambda v: (size(v.known) >= _MIN_COMMON_TERMS)
        & (l2_norm(v.known) >= threshold * v.norm),
    )


def _build_postings(
    docs: DataFrame, templates: Sequence[tuple[str, str]], index: _TfidfIndex
) -> DataFrame:
    rows = [
        {
            "template": template_id,
            "license": spdx,
            "template_norm": math.hypot(*vector.values()),
            "vector": vector,
        }
        for template_id, ((spdx, _), vector) in enumerate(zip(templates, index.vectors))
    ]
    schema = "array<struct<template:int, license:string, template_norm:double, vector:map<string,double>>>"
    template_vectors = docs.sparkSession.range(1, numPartitions=1).select(
        inline(nested_literal(rows, schema))
    )
    postings = template_vectors.select(
        "*", explode("vector").alias("term", "template_weight")
    ).drop("vector")
    return postings.hint(
        "broadcast" if sum(map(len, index.vectors)) <= MAX_BROADCAST_TERMS else "merge"
    )
