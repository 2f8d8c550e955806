"""Text classification."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    CountVectorizer,
    RegexTokenizer,
    SQLTransformer,
    StringIndexer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, get, lit

from rillwork.functions import ColumnOrName, as_column

# Tokenizer patterns. Short word pieces also work for scripts without word separators.
WORD_PATTERN = r"[\p{L}\p{N}]+"
WORD_PIECE_PATTERN = r"\p{L}{1,3}"


class TextClassifier:
    """Naive Bayes text classifier over binary term features.

    Training is count-based and non-iterative. Terms are hashed into a fixed number of buckets, which bounds the
    vocabulary regardless of corpus size, so prediction needs no shuffle and works on streams. Each term counts once
    per text, so very long texts don't dominate. A classifier trained on an empty dataset has no model and
    predicts null.
    """

    def __init__(self, model: PipelineModel | None):
        self.model = model
        self.labels: list[str] = list(model.stages[0].labels) if model else []

    @classmethod
    def train(
        cls,
        examples: DataFrame,
        token_pattern: str = WORD_PATTERN,
        num_buckets: int = 2**18,
    ) -> "TextClassifier":
        """Train a classifier on rows with non-null ``text`` and ``label`` columns."""
        if examples.isEmpty():
            return cls(None)
        bucket_expr = (
            f"transform(_terms, term -> string(pmod(hash(term), {num_buckets})))"
        )
        stages = [
            StringIndexer(
                inputCol="_label", outputCol="_class", stringOrderType="alphabetAsc"
            ),
            # Also match the end of the text as a term, so the vocabulary is never empty.
            RegexTokenizer(
                inputCol="_text",
                outputCol="_terms",
                pattern=rf"{token_pattern}|\z",
                gaps=False,
                minTokenLength=0,
            ),
            SQLTransformer(
                statement=f"SELECT *, {bucket_expr} AS _buckets FROM __THIS__"
            ),
            # Unlike plain feature hashing, this ignores unseen terms, which would bias predictions toward the rarer label.
            CountVectorizer(
                inputCol="_buckets",
                outputCol="_features",
                vocabSize=num_buckets,
                binary=True,
            ),
            NaiveBayes(
                featuresCol="_features",
                labelCol="_class",
                predictionCol="_best",
                probabilityCol="_chances",
            ),
        ]
        training_df = examples.select(
            col("text").alias("_text"), col("label").cast("string").alias("_label")
        )
        return cls(Pipeline(stages=stages).fit(training_df))

    @classmethod
    def load(cls, path: str) -> "TextClassifier":
        """Load a classifier from the model saved at ``path``."""
        return cls(PipelineModel.load(path))

    def predict(self, df: DataFrame, text: ColumnOrName = "text") -> DataFrame:
        """Add ``predicted``, the label as a string, and ``chances``, the probabilities of all :attr:`labels`."""
        if self.model is None:
            null_label = lit(None).cast("string")
            empty_probabilities = array().cast("array<double>")
            return df.withColumns(
                {"predicted": null_label, "chances": empty_probabilities}
            )
        scored = self.model.transform(
            df.withColumn("_text", coalesce(as_column(text), lit("")))
        )
        predicted = get(lit(self.labels), col("_best").cast("int"))
        return scored.select(
            *df.columns,
            predicted.alias("predicted"),
            vector_to_array("_chances").alias("chances"),
        )

    def chance_of(self, label: str) -> Column:
        """Return the probability of ``label`` in the output of :meth:`predict`, or 0.5 if there is no model."""
        if label in self.labels:
            return col("chances")[self.labels.index(label)]
        return lit(0.0 if self.labels else 0.5)
