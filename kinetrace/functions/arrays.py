"""Column expressions for class probabilities and feature sequences."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_repeat,
    concat,
    lit,
    size,
)

from kinetrace.functions.numeric import ColumnOrName, to_column

DECISION_THRESHOLD = 0.5


def predicted_class(
    score: ColumnOrName, threshold: float = DECISION_THRESHOLD
) -> Column:
    """Return 1 if the probability exceeds the threshold, else 0."""
    return (to_column(score) > threshold).cast("int")


def argmax(probabilities: ColumnOrName) -> Column:
    """Return the zero-based index of the largest element. Ties resolve to the lowest index."""
    return (array_position(probabilities, array_max(probabilities)) - 1).cast("int")


def one_hot(label: ColumnOrName, n_classes: int) -> Column:
    """One-hot encode a label as an array of length ``n_classes``."""
    return array(
        [(to_column(label) == index).cast("int") for index in range(n_classes)]
    )


def pad_sequence(sequence: ColumnOrName, length: int, width: int) -> Column:
    """Cast a sequence of vectors to float32 and right-pad it to ``length`` with zero vectors of size ``width``."""
    zeros = array_repeat(lit(0.0).cast("float"), width)
    return concat(
        to_column(sequence).cast("array<array<float>>"),
        array_repeat(zeros, length - size(sequence)),
    )
