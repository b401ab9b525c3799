"""Category suggestions for descriptions no rule matches, learned from the ones rules do.

A naive Bayes model over the words of distinct descriptions. Words are hashed into a fixed
number of slots, so the model keeps its size as the ledger grows, and each description is
scored where it lies, without a join that frequent words could skew.

Labelled examples are distinct descriptions whose category comes from a rule. A fixed
20% of them, chosen by a hash of the text, is held out: the model is trained on the rest
and its accuracy on the held-out part is reported next to the suggestions.
"""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.rules import Rule, matched_category
from ledgerloom.schema import UNCATEGORIZED
from ledgerloom.session import stored_copy

# Words are runs of letters and digits; pure numbers (references, store numbers) and
# single characters carry no category signal.
_SEPARATORS = r"(?U)[^\p{L}\p{N}]+"
WORD_SLOTS = 1 << 16
HOLDOUT_BUCKETS = 5  # one bucket of five: 20% held out


def words(description: Column) -> Column:
    """Distinct words of a description worth learning from."""
    parts = F.split(description, _SEPARATORS)
    return F.array_distinct(
        F.filter(parts, lambda w: (F.length(w) >= 2) & ~w.rlike("^[0-9]+$"))
    )


def held_out(description: Column) -> Column:
    """True for the fixed 20% of descriptions kept out of training."""
    return F.pmod(F.xxhash64(description), F.lit(HOLDOUT_BUCKETS)) == 0


def labelled_descriptions(categorised: DataFrame, rules: list[Rule]) -> DataFrame:
    """Distinct descriptions with the category a rule gives them (defaults excluded)."""
    distinct = categorised.where(F.col("description").isNotNull()).select("description").distinct()
    label = matched_category(F.col("description"), rules)
    return distinct.select("description", label.alias("label")).where(F.col("label").isNotNull())


class CategoryModel:
    """Naive Bayes over hashed words: its size is fixed, whatever the number of words."""

    def __init__(self, training: DataFrame):
        """Learn from ``description`` and ``label``; without rows, every prediction is null."""
        counted = training.groupBy("label").count().collect()  # one row per category of the rule list
        self.labels = sorted(row["label"] for row in counted)
        self.hashing = HashingTF(inputCol="words", outputCol="features", numFeatures=WORD_SLOTS, binary=True)
        if self.labels:
            number = F.array_position(F.array(*map(F.lit, self.labels)), F.col("label")) - 1
            examples = self._features(training).select("features", number.cast("double").alias("label"))
            # The complement form suits categories of very unequal size.
            self.model = NaiveBayes(modelType="complement").fit(examples)

    def _features(self, descriptions: DataFrame) -> DataFrame:
        return self.hashing.transform(descriptions.withColumn("words", words(F.col("description"))))

    def predict(self, descriptions: DataFrame) -> DataFrame:
        """``descriptions`` with the likeliest category and its probability."""
        columns = descriptions.columns
        if not self.labels:
            return descriptions.select(
                *columns,
                F.lit(None).cast("string").alias("suggested_category"),
                F.lit(None).cast("double").alias("confidence"),
            )
        scored = self.model.transform(self._features(descriptions))
        return scored.select(
            *columns,
            F.get(F.array(*map(F.lit, self.labels)), F.col("prediction").cast("int")).alias("suggested_category"),
            F.array_max(vector_to_array("probability")).alias("confidence"),
        )


def suggest_categories(categorised: DataFrame, rules: list[Rule]) -> tuple[DataFrame, DataFrame]:
    """Suggestions for uncategorised descriptions, and the holdout accuracy.

    Returns ``(suggestions, holdout)``: one row per distinct non-null description
    categorised ``Uncategorized`` with ``suggested_category`` and ``confidence``, and a
    one-row frame with the held-out count, correct count and accuracy. The ledger's own
    categories are not changed.
    """
    # Learning and testing read the examples several times; the ledger is read once for them.
    labelled = stored_copy(labelled_descriptions(categorised, rules))
    model = CategoryModel(labelled.where(~held_out(F.col("description"))))

    test = labelled.where(held_out(F.col("description")))
    holdout = model.predict(test).agg(
        F.count(F.lit(1)).cast("bigint").alias("held_out"),
        F.count_if(F.col("suggested_category") == F.col("label")).cast("bigint").alias("correct"),
    ).withColumn(
        "accuracy", F.when(F.col("held_out") > 0, F.col("correct") / F.col("held_out"))
    )

    unlabelled = (
        categorised.where((F.col("category") == UNCATEGORIZED) & F.col("description").isNotNull())
        .select("description")
        .distinct()
    )
    return model.predict(unlabelled), holdout
