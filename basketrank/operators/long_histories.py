"""Skew handling that computes exact neighbours without self-joining very long purchase histories.

A walk-in account may have bought most of the catalogue, and generating all its product pairs would
dominate the cost of the job. Nearly all of those pairs have no other common buyer, and very few of
them can qualify for a neighbour list.

Such entries are therefore *deferred*. A deferred entry is removed from the right matrix, where it
would generate a cell for every product in the history, and is attached to its column as an
attribute. Its term is still added to every cell generated by another buyer. At most one entry per
product is deferred, so a cell is pruned only if that customer is its sole common buyer, and an
entry is deferred only if the pruned cells cannot affect the result.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketrank.columns import (
    BUYERS,
    CUSTOMER,
    PAIR_KEYS,
    PRODUCT,
    RANK,
    SUPPORT,
    VALUE,
)
from basketrank.functions.numeric import UNIT, select_by_index, zero_if_missing
from basketrank.operators.ratings import SQUARES
from basketrank.plans.cells import COLUMN, KEY, ROW, CellRule, Cells
from basketrank.plans.joins import lookup_join
from basketrank.plans.limits import LONG_HISTORY
from basketrank.plans.ranking import Order, top_per_group
from basketrank.plans.scratch import materialize

log = logging.getLogger(__name__)

# Selects the entries whose single-buyer pairs cannot rank in the top k for any other product.
OutrankedFn = Callable[[DataFrame, int], DataFrame]

# Each history adds a column. Any further long histories are multiplied in full across many tasks.
_MAX_HISTORIES = 8

_SLOT = "deferred_slot"
_DEFERRED = "deferred_value"


@dataclass(frozen=True)
class LongHistories:
    """The customers with the longest histories, longest first, and their matrix entries."""

    customers: list
    entries: DataFrame

    def defer(
        self, deferrable: DataFrame, left: DataFrame, right: DataFrame, rule: CellRule
    ) -> tuple[DataFrame, DataFrame, CellRule]:
        """Defer one ``deferrable`` entry per product and return the updated matrices and rule."""
        customers = F.lit(self.customers)
        value_cols = [f"long_value_{slot}" for slot in range(len(self.customers))]
        pivoted = self.entries.groupBy(F.col(PRODUCT).alias(ROW)).agg(
            *(
                F.max(F.when(F.col(CUSTOMER) == customer, F.col(VALUE))).alias(name)
                for customer, name in zip(self.customers, value_cols)
            )
        )
        slot = (F.array_position(customers, F.col(CUSTOMER)) - 1).cast("int")
        deferred = deferrable.groupBy(F.col(PRODUCT).alias(COLUMN)).agg(
            F.min(slot).alias(_SLOT), F.min_by(VALUE, slot).alias(_DEFERRED)
        )
        left = lookup_join(left, materialize(pivoted), ROW, "left")
        right = lookup_join(right, materialize(deferred), COLUMN, "left")
        is_deferred = F.col(KEY).eqNullSafe(F.get(customers, F.col(_SLOT)))

        def add_deferred_terms(cells: Cells) -> Cells:
            x = select_by_index(cells[_SLOT], [cells[name] for name in value_cols])
            y = cells[_DEFERRED]
            terms = {name: term(x, y) for name, term in rule.terms.items()} | {
                SUPPORT: 1.0
            }
            return {
                name: cells[name] + zero_if_missing(x, terms[name]) for name in terms
            }

        pruned_right = right.filter(~is_deferred)
        return (
            materialize(left),
            materialize(pruned_right),
            replace(rule, amend=add_deferred_terms),
        )


def find(entries: DataFrame) -> LongHistories | None:
    """Return the longest histories above the ``LONG_HISTORY`` limit, or None if there are none."""
    sizes = (
        entries.groupBy(CUSTOMER)
        .count()
        .filter(F.col("count") > LONG_HISTORY.of(entries))
    )
    longest = sizes.orderBy(F.desc("count"), CUSTOMER).take(_MAX_HISTORIES)
    if not longest:
        return None
    log.info("Found long histories of %s products", [row["count"] for row in longest])
    customers = [row[CUSTOMER] for row in longest]
    return LongHistories(
        customers, materialize(entries.filter(F.col(CUSTOMER).isin(customers)))
    )


def by_weight(entries: DataFrame, k: int) -> DataFrame:
    """Return the entries outranked under cosine similarity. Values must be non-negative.

    An entry's weight is its value divided by its product's L2 norm. With one common buyer the
    cosine is the product of two weights, and more buyers can only increase it. The top ``k + 1``
    entries by weight therefore outrank any entry whose weight is lower by more than the rounding
    tolerance. Among equal weights, the ``k + 1`` smallest product codes outrank the rest.
    """
    weight = F.col("weight")
    weighted = entries.withColumn(
        "weight", F.zeroifnull(F.try_divide(VALUE, F.sqrt(SQUARES)))
    )
    cutoff_entries = _nth_entry(weighted, [weight.desc(), PRODUCT], k + 1)
    thresholds = cutoff_entries.select(CUSTOMER, weight.alias("bar"))
    # A difference this large survives rounding even when multiplied by the history's lowest weight.
    tolerances = (
        weighted.filter(weight > 0)
        .groupBy(CUSTOMER)
        .agg((2 / UNIT / F.min(weight)).alias("gap"))
    )
    is_below_threshold = F.coalesce(weight < F.col("bar") - F.col("gap"), F.lit(False))
    with_thresholds = weighted.join(
        F.broadcast(thresholds.join(tolerances, CUSTOMER)), CUSTOMER, "left"
    )
    top_entries = top_per_group(
        with_thresholds.filter(~is_below_threshold),
        [CUSTOMER, "weight"],
        [PRODUCT],
        k + 1,
    )
    return entries.join(top_entries, PAIR_KEYS, "left_anti")


def by_code(entries: DataFrame, k: int) -> DataFrame:
    """Return the entries outranked under co-rated cosine similarity. Values must be non-negative.

    A product with a single buyer has the maximum similarity, 1, to all that buyer's other products.
    Ties are broken by ascending code, so the first ``k + 1`` such products outrank all later codes.
    """
    single_buyer = entries.filter((F.col(BUYERS) == 1) & (F.col(VALUE) > 0))
    thresholds = _nth_entry(single_buyer, [PRODUCT], k + 1).select(
        CUSTOMER, F.col(PRODUCT).alias("bar")
    )
    return entries.join(F.broadcast(thresholds), CUSTOMER).filter(
        F.col(PRODUCT) > F.col("bar")
    )


def _nth_entry(entries: DataFrame, order: Order, n: int) -> DataFrame:
    """Return each customer's ``n``-th entry, if any. Long histories are few, so this is small."""
    return top_per_group(entries, [CUSTOMER], order, n).filter(F.col(RANK) == n)
