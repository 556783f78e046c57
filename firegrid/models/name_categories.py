"""Predict a facility's category from its name, for points of interest that have no type."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    collect_set,
    get,
    lit,
    regexp_extract_all,
    sort_array,
    upper,
)

from firegrid.functions.text import OTHER_CATEGORY, category, is_known_label
from firegrid.sources.files import read_table

WORD_BUCKETS = 2**16
SMOOTHING = 0.02


def categorise_names(names: DataFrame, facilities: DataFrame) -> DataFrame:
    """Add ``category`` and ``confidence`` to each ``name``, training on facilities of known type.

    The model is naive Bayes on the words of a name. Feature hashing keeps its size fixed regardless
    of the number of names. With no training data, every name is Civic/Other with confidence 0.
    """
    examples = facilities.filter(
        is_known_label("building_name") & is_known_label("building_type")
    )
    examples = examples.select(
        _tokenize("building_name").alias("words"), category().alias("category")
    )
    (classes,) = examples.agg(sort_array(collect_set("category"))).first()
    if not classes:
        return names.withColumns(
            {"category": lit(OTHER_CATEGORY), "confidence": lit(0.0)}
        )

    hashing_tf = HashingTF(
        numFeatures=WORD_BUCKETS, binary=True, inputCol="words", outputCol="features"
    )
    labelled = examples.withColumn(
        "label", array_position(lit(classes), col("category")) - 1
    )
    model = NaiveBayes(smoothing=SMOOTHING).fit(hashing_tf.transform(labelled))
    return model.transform(
        hashing_tf.transform(names.withColumn("words", _tokenize("name")))
    ).select(
        *names.columns,
        get(lit(classes), col("prediction").cast("int")).alias("category"),
        array_max(vector_to_array(col("probability"))).alias("confidence"),
    )


def _tokenize(name_col: str) -> Column:
    """Split a name into uppercase words. Unlike lowercasing, this unifies the sharp s and "ss"."""
    return regexp_extract_all(upper(name_col), lit(r"[\p{L}\p{N}]+"), 0)


def poi_category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the category of each distinct point-of-interest name, excluding placeholders."""
    names = (
        read_table(spark, data_dir, "pois")
        .filter(is_known_label("name"))
        .select("name")
    )
    return categorise_names(names.distinct(), read_table(spark, data_dir, "facilities"))
