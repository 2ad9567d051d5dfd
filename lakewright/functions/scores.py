"""Row-level metrics for evaluating model predictions against reference answers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakewright.functions.columns import ColumnOrName, as_column
from lakewright.functions.text import trim_white_space
from lakewright.functions.vectors import array_sum


def exact_match(prediction: ColumnOrName, reference: ColumnOrName) -> Column:
    """Check whether two strings are equal, ignoring leading and trailing whitespace."""
    return trim_white_space(prediction) == trim_white_space(reference)


def shared_items(
    prediction: ColumnOrName, reference: ColumnOrName, separator: str = ","
) -> Column:
    """Count the distinct trimmed items common to two delimited strings."""
    items = [
        F.transform(F.split(as_column(text), rf"\Q{separator}\E"), trim_white_space)
        for text in (prediction, reference)
    ]
    return F.size(F.array_intersect(*items))


def token_overlap(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the size of the multiset intersection of two token arrays.

    The arrays are sorted together, then a single pass matches each right token to an unmatched left token.
    """

    def tag_with_side(tokens: ColumnOrName, side: int) -> Column:
        return F.transform(
            as_column(tokens),
            lambda token: F.struct(token.alias("token"), F.lit(side).alias("side")),
        )

    def make_state(
        token: Column, unmatched_count: Column, match_count: Column
    ) -> Column:
        return F.struct(
            token.alias("token"),
            unmatched_count.alias("waiting"),
            match_count.alias("pairs"),
        )

    def update_state(acc: Column, item: Column) -> Column:
        unmatched_count = F.when(
            acc["token"] == item["token"], acc["waiting"]
        ).otherwise(0)
        is_match = (item["side"] > 0) & (unmatched_count > 0)
        return make_state(
            item["token"],
            unmatched_count - item["side"],
            acc["pairs"] + is_match.cast("int"),
        )

    merged = F.sort_array(F.concat(tag_with_side(left, -1), tag_with_side(right, 1)))
    return F.aggregate(merged, make_state(F.lit(""), F.lit(0), F.lit(0)), update_state)[
        "pairs"
    ]


def reciprocal_rank(positive: ColumnOrName, negatives: ColumnOrName) -> Column:
    """Return the reciprocal rank of the positive score among the negatives. Tied negatives rank ahead of it."""
    return 1 / (
        1
        + F.size(
            F.filter(as_column(negatives), lambda score: score >= as_column(positive))
        )
    )


def info_nce(
    positive: ColumnOrName, negatives: ColumnOrName, temperature: float = 1.0
) -> Column:
    """Compute the InfoNCE contrastive loss, using the log-sum-exp trick to avoid overflow."""
    scores = F.array_append(as_column(negatives), as_column(positive))

    def compute_loss(max_score: Column) -> Column:
        sum_exp = array_sum(
            F.transform(scores, lambda score: F.exp((score - max_score) / temperature))
        )
        return F.log(sum_exp) + (max_score - as_column(positive)) / temperature

    return F.aggregate(
        scores,
        as_column(positive),
        lambda acc, score: F.greatest(acc, score),
        compute_loss,
    )


def log_loss(probability: ColumnOrName) -> Column:
    """Return -ln(p), or infinity when the probability is 0."""
    probability = as_column(probability)
    return F.when(probability == 0, float("inf")).otherwise(0.0 - F.log(probability))
