"""Translation and entity sentiment analysis for batch or streaming DataFrames, with pluggable backends."""

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_join,
    array_remove,
    array_union,
    col,
    concat,
    get,
    greatest,
    inline,
    lit,
    pandas_udf,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from rillwork.functions.numbers import deterministic_uniform
from rillwork.functions.text import hashtags, tokens
from rillwork.operators.classifier import TextClassifier
from rillwork.operators.records import with_column_no_pushdown

# Takes the text, source language and target language. The text is null for rows that need no translation.
Translator = Callable[[Column, Column, str], Column]

# Takes rows with ``id`` and ``text``, and returns zero or more rows for each, with the input columns plus
# ``token_index``, ``entity`` and the ``SCORE_COLUMNS``.
Extractor = Callable[[DataFrame], DataFrame]

SCORE_COLUMNS = ("sentiment_score", "sentiment_magnitude", "salience")


def placeholder_translator(text: Column, language: Column, target: str) -> Column:
    """Stub translator that only adds a prefix to the text."""
    return concat(lit("Translated: "), text)


def placeholder_extractor(rows: DataFrame) -> DataFrame:
    """Stub extractor that treats every token as an entity and assigns deterministic dummy scores."""
    entities = rows.select(
        "*", posexplode(tokens("text")).alias("token_index", "entity")
    )
    return entities.withColumns(
        {
            name: deterministic_uniform("id", "token_index", lit(name))
            for name in SCORE_COLUMNS
        }
    )


def model_extractor(
    classifier: TextClassifier,
    positive_label: str,
    names: Sequence[str],
    context_size: int = 8,
) -> Extractor:
    """Build an extractor that finds hashtags and the given ``names`` and scores them with a trained sentiment model.

    A mention's score, from -1 to 1, is the predicted sentiment of the text within ``context_size`` tokens of it. Its
    magnitude is the absolute score, and its salience is its entity's share of all mentions in the text.
    """

    def build_mention(index: Column) -> Column:
        entity = get("_tokens", index)
        start = greatest(index - context_size, lit(0))
        context = array_join(
            F.slice("_tokens", start + 1, index + context_size - start + 1), " "
        )
        salience = 1 - size(array_remove("_mentions", entity)) / size("_mentions")
        return struct(
            index.alias("token_index"),
            entity.alias("entity"),
            context.alias("_context"),
            salience.alias("salience"),
        )

    def extract(rows: DataFrame) -> DataFrame:
        # Find mentions before exploding, so a long text isn't duplicated for each of its tokens.
        known_entities = array_union(hashtags("text"), lit(list(names)))
        positions = transform(
            "_tokens", lambda token, index: when(array_contains("_known", token), index)
        )
        tokenized = with_column_no_pushdown(
            with_column_no_pushdown(rows, "_tokens", tokens("text")),
            "_known",
            known_entities,
        )
        indexed = with_column_no_pushdown(
            tokenized, "_places", array_compact(positions)
        )
        annotated = with_column_no_pushdown(
            indexed,
            "_mentions",
            transform("_places", lambda index: get("_tokens", index)),
        )
        mentions = annotated.select(
            *rows.columns, inline(transform("_places", build_mention))
        )

        score = 2 * classifier.chance_of(positive_label) - 1
        scored = classifier.predict(mentions, "_context")
        scored = scored.withColumns(
            {"sentiment_score": score, "sentiment_magnitude": F.abs(score)}
        )
        return scored.select(*rows.columns, "token_index", "entity", *SCORE_COLUMNS)

    return extract


def translate(
    rows: DataFrame, translator: Translator = placeholder_translator, target: str = "en"
) -> DataFrame:
    """Translate ``text`` where ``lang`` differs from ``target``, and add a ``translated`` flag.

    Spark evaluates a Python UDF on every row, even inside a conditional. Texts that need no translation are
    therefore passed to the translator as null, which keeps this a single pass.
    """
    needs_translation = col("lang") != target
    text = col("text")
    translation = translator(when(needs_translation, text), col("lang"), target)
    return rows.withColumns(
        {
            "translated": needs_translation,
            "text": when(needs_translation, translation).otherwise(text),
        }
    )


def batch_translator(
    client_factory: Callable[[], Callable[[list[str], str, str], list[str]]],
) -> Translator:
    """Build a translator backed by a Python model or service client that accepts batches of texts.

    ``client_factory`` is called once per task and returns a function that takes the texts, source language and
    target language. Texts are deduplicated per source language within each batch.
    """

    def translator(text: Column, language: Column, target: str) -> Column:
        @pandas_udf("string")
        def translate_batches(
            batches: Iterator[tuple[pd.Series, pd.Series]],
        ) -> Iterator[pd.Series]:
            client = client_factory()
            for texts, languages in batches:
                translations = texts.copy()
                for source, source_texts in texts.dropna().groupby(languages):
                    unique_texts = source_texts.unique().tolist()
                    translation_by_text = dict(
                        zip(
                            unique_texts,
                            client(unique_texts, source, target),
                            strict=True,
                        )
                    )
                    translations[source_texts.index] = source_texts.map(
                        translation_by_text
                    )
                yield translations

        return translate_batches(text, language)

    return translator
