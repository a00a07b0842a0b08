"""Term weighting and score aggregation. These expressions read the `tf`, `df`, `length` and `weight` columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from termloom.functions.arrays import collect_in_order

BM25_K1 = 1.2
BM25_B = 0.75


def ratio_weight() -> Column:
    """Compute tf / df, the default term weight for all searches."""
    return F.col("tf") / F.col("df")


def log_weight(file_count: int) -> Column:
    """Compute unsmoothed TF-IDF as tf * ln(N / df) (Salton and Buckley, 1988)."""
    return F.col("tf") * F.log(file_count / F.col("df"))


def bm25_idf(file_count: int) -> Column:
    """Compute the non-negative variant of the BM25 inverse document frequency."""
    return F.log(1 + (file_count - F.col("df") + 0.5) / (F.col("df") + 0.5))


def bm25_saturation(avg_doc_length: float) -> Column:
    """Compute the BM25 term frequency component, which saturates at k1 + 1 and penalizes long documents."""
    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * F.col("length") / avg_doc_length)
    return (BM25_K1 + 1) * F.col("tf") / (F.col("tf") + length_norm)


def sum_in_term_order(order_by: str = "term") -> Column:
    """Sum `weight` in ascending `term` order over the matching terms of one query and file.

    A plain sum depends on row order, so floating-point rounding could reorder tied files between
    runs. `order_by` can also name a column of term ordinals.
    """
    return F.aggregate(
        collect_in_order("weight", order_by),
        F.lit(0.0),
        lambda total, weight: total + weight,
    )


def sum_in_slot_order(num_slots: int) -> Column:
    """Like `sum_in_term_order`, with `slot` as the 0-based term ordinal. Several times faster, as it avoids arrays."""
    return F.expr(
        " + ".join(f"sum(if(slot = {slot}, weight, 0D))" for slot in range(num_slots))
    )


def round_score(score: Column | str) -> Column:
    """Round a score to nine decimal places so floating-point error in logarithms doesn't affect ranking."""
    return F.round(score, 9)
