"""Predict a product's category from its name using a decision list (Yarowsky, 1994).

Each word in the training data maps to its most frequent category. A product gets the category of
the highest-confidence word in its name, so brands and adjectives cannot outweigh the noun. The
model is a DataFrame, so it scales with the vocabulary and need not fit on one machine.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.joins import prepare_skew_join

# Pseudocount of occurrences in other categories, added for each word to avoid overconfidence in
# rare words.
CONFIDENCE_SMOOTHING = 2


def fit_word_categories(training_df: DataFrame) -> DataFrame:
    """Learn a `suggestion` and `confidence` per `word` from `product_name` and `category_id`."""
    counts = (
        training_df.select(F.explode(_distinct_words()).alias("word"), "category_id")
        .groupBy("word", "category_id")
        .count()
    )
    return counts.groupBy("word").agg(
        _argmax("count", "category_id").alias("suggestion"),
        (F.max("count") / (F.sum("count") + CONFIDENCE_SMOOTHING)).alias("confidence"),
    )


def suggest_categories(
    products: DataFrame, key_columns: Sequence[str], training_df: DataFrame
) -> DataFrame:
    """Predict a `suggested_category_id` per key, using the majority class if no word is known."""
    rules = prepare_skew_join(fit_word_categories(training_df), ["word"])
    majority_category = (
        training_df.groupBy("category_id").count().agg(_argmax("count", "category_id"))
    )
    fallback = F.lit(majority_category.first()[0]).cast("string")
    suggestion = F.coalesce(_argmax("confidence", "suggestion"), fallback)
    return (
        products.select(*key_columns, F.explode_outer(_distinct_words()).alias("word"))
        .join(rules, "word", "left")
        .groupBy(*key_columns)
        .agg(suggestion.alias("suggested_category_id"))
    )


def _distinct_words() -> Column:
    words = F.regexp_extract_all(F.lower("product_name"), F.lit(r"[\p{L}\p{N}]+"), 0)
    return F.array_distinct(words)


def _argmax(score_column: str, label_column: str) -> Column:
    return F.max(F.struct(score_column, label_column))[label_column]
