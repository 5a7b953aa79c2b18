"""Shuffle-free batch and streaming inference on rows or arrays of records."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fenceline.functions.names import named
from fenceline.functions.numeric import finite
from fenceline.model.bundle import Bundle
from fenceline.model.forest import THRESHOLD, Forest, as_matrix


def predicted_label(
    probability: Column, threshold: Column | float = THRESHOLD
) -> Column:
    """Return 1 if the probability is strictly above the threshold, else 0; null if it is null or non-finite."""
    return (finite(probability) > threshold).cast("int")


def predict_probability(bundle: Bundle, features: Sequence[str]) -> Column:
    """Predict the positive-class probability from unscaled ``features``. The result is never null."""
    forest = Forest(bundle, features)

    @F.arrow_udf("double")
    def probability(*columns: pa.Array) -> pa.Array:
        return pa.array(forest.probabilities(as_matrix(columns)))

    return probability(*(named(name).cast("double") for name in features))


def predict_record_labels(
    bundle: Bundle, features: Sequence[str], records: Column
) -> Column:
    """Predict a label for each record in an array of feature structs. A null array produces an empty array."""
    forest = Forest(bundle, features)

    @F.arrow_udf("array<int>")
    def labels(record_arrays: pa.Array) -> pa.Array:
        flat_records = record_arrays.flatten()
        is_positive = (
            forest.probabilities(
                as_matrix([flat_records.field(name) for name in features])
            )
            > THRESHOLD
        )
        end_offsets = record_arrays.value_lengths().fill_null(0).to_numpy().cumsum()
        return pa.ListArray.from_arrays(
            np.append(0, end_offsets), is_positive.astype(np.int32)
        )

    return labels(records)


def score(df: DataFrame, bundle: Bundle, features: Sequence[str]) -> DataFrame:
    """Add ``probability`` and ``prediction`` columns."""
    return df.withColumn(
        "probability", predict_probability(bundle, features)
    ).withColumn("prediction", predicted_label(F.col("probability")))
