"""Convert model logits to probabilities, predicted classes and losses."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    exp,
    expr,
    get,
    greatest,
    lit,
    log,
    log1p,
    transform,
    when,
)

from cardsieve.functions.sql_text import quoted

# Smaller probabilities are flushed to 0, since they are close to underflow anyway.
MIN_PROBABILITY = 1e-300


def argmax(logits_col: str) -> Column:
    """Return the 0-based index of the largest logit. Ties resolve to the lowest index."""
    quoted_col = quoted(logits_col)
    return expr(f"int(array_position({quoted_col}, array_max({quoted_col})) - 1)")


def margin(logits_col: str) -> Column:
    """Return the second logit minus the first, which ranks rows like the probability but never saturates."""
    quoted_col = quoted(logits_col)
    return expr(f"double(get({quoted_col}, 1)) - double(get({quoted_col}, 0))")


def sigmoid(logit_margin: Column) -> Column:
    """Convert a margin to the probability of class 1."""
    return _flush_to_zero(1 / (1 + exp(-logit_margin)))


def softmax(logits_col: str) -> Column:
    """Convert an array of logits to class probabilities."""
    exp_logits = _shifted_exp(logits_col)
    return aggregate(
        exp_logits,
        lit(0.0),
        lambda acc, x: acc + x,
        lambda total: transform(exp_logits, lambda x: _flush_to_zero(x / total)),
    )


def cross_entropy(logits_col: str, label_col: str) -> Column:
    """Return the negative log-probability of the true class. It stays finite even for very large logits."""
    sum_exp = aggregate(_shifted_exp(logits_col), lit(0.0), lambda acc, x: acc + x)
    return log(sum_exp) + (
        array_max(logits_col).cast("double") - get(logits_col, label_col)
    )


def margin_cross_entropy(logit_margin: Column, label: Column) -> Column:
    """Compute binary cross-entropy directly from the margin."""
    wrong_class_margin = when(label == 1, -logit_margin).otherwise(logit_margin)
    return greatest(wrong_class_margin, lit(0.0)) + log1p(exp(-F.abs(logit_margin)))


def _shifted_exp(logits_col: str) -> Column:
    """Compute exp(logit - max logit) for each logit. The shift prevents overflow."""
    quoted_col = quoted(logits_col)
    return expr(
        f"transform({quoted_col}, logit -> exp(double(logit) - array_max({quoted_col})))"
    )


def _flush_to_zero(probability: Column) -> Column:
    return when(probability < MIN_PROBABILITY, 0.0).otherwise(probability)
