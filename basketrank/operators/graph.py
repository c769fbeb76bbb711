"""Connected components and PageRank on the product similarity graph."""

from fractions import Fraction
from itertools import pairwise
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketrank.columns import BUYERS, DUMMY, PRODUCT, SIMILAR, SIMILARITY, SUPPORT
from basketrank.operators.ratings import Ratings
from basketrank.operators.similarity import find_nearest_products
from basketrank.operators.targets import with_purchase_dummy
from basketrank.plans.joins import lookup_join
from basketrank.plans.scratch import materialize_with_cleanup, materialize

FAMILY = "family_id"

_NODE, _OTHER, _LEAST = "node", "other", "least"
_VISITS, _CHANCE = "visits", "chance"

# PageRank is materialized and checked for convergence after this many iterations.
_STEPS_PER_PASS = 8


def find_strong_links(
    binary_ratings: Ratings, min_support: int, min_cosine: Fraction
) -> DataFrame:
    """Return ``product_id, similar_id`` edges whose binary cosine is at least ``min_cosine``.

    Candidates are found in floating point with a slightly lower threshold, then checked with
    exact integer arithmetic.
    """
    candidates = find_nearest_products(
        binary_ratings, "cosine", None, float(min_cosine) - 1e-6, min_support
    )
    edges = materialize(candidates.filter(F.col(PRODUCT) > F.col(SIMILAR)))
    for id_col in (PRODUCT, SIMILAR):
        buyer_counts = binary_ratings.products.select(PRODUCT, BUYERS).toDF(
            id_col, f"{id_col}_buyers"
        )
        edges = lookup_join(edges, buyer_counts, id_col)
    support, a, b = (
        F.col(name).cast("decimal(15,0)")
        for name in (SUPPORT, f"{PRODUCT}_buyers", f"{SIMILAR}_buyers")
    )
    meets_threshold = (
        support * support * min_cosine.denominator**2 >= a * b * min_cosine.numerator**2
    )
    return edges.filter(meets_threshold).select(PRODUCT, SIMILAR)


def find_product_families(
    interactions: DataFrame,
    min_support: int = 3,
    min_cosine: Fraction = Fraction(3, 10),
) -> DataFrame:
    """Return ``product_id, family_id, family_size`` for the connected components of strong links.

    The family ID is the component's smallest product ID. An isolated product is its own family.
    """
    binary_ratings = Ratings.of(with_purchase_dummy(interactions), DUMMY)
    roots = materialize_with_cleanup(
        interactions.sparkSession,
        lambda: connected_components(
            find_strong_links(binary_ratings, min_support, min_cosine)
        ),
    )
    members = materialize(
        binary_ratings.products.join(
            roots.toDF(PRODUCT, FAMILY), PRODUCT, "left"
        ).select(PRODUCT, F.coalesce(FAMILY, PRODUCT).alias(FAMILY))
    )
    family_sizes = members.groupBy(FAMILY).agg(F.count("*").alias("family_size"))
    return lookup_join(members, family_sizes, FAMILY).select(
        PRODUCT, FAMILY, "family_size"
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each node of an undirected edge list to the smallest node in its component.

    That root node has no row of its own. Alternating large-star and small-star steps (Kiveris
    et al., SoCC 2014) converge in a logarithmic number of iterations, even on a long chain.
    """
    node, neighbour = F.col(_NODE), F.col(_OTHER)
    directed_edges = edge_list.select(
        F.greatest(*edge_list.columns), F.least(*edge_list.columns)
    ).toDF(_NODE, _OTHER)
    edges = materialize(directed_edges.filter(node != neighbour).distinct())
    while True:
        node_stats = materialize(
            edges.union(edges.select(_OTHER, _NODE))
            .groupBy(_NODE)
            .agg(
                F.min(F.least(node, neighbour)).alias(_LEAST),
                F.count("*").alias("degree"),
            )
        )
        if not node_stats.filter(
            (F.col(_LEAST) < node) & (F.col("degree") > 1)
        ).count():
            return edges

        # Large-star: connect each node to the neighbourhood minimum of every smaller neighbour.
        new_edges = lookup_join(
            edges, node_stats.select(node.alias(_OTHER), _LEAST), _OTHER
        )
        edges = materialize(
            new_edges.select(_NODE, F.col(_LEAST).alias(_OTHER)).distinct()
        )

        # Small-star: connect each node and all its smaller neighbours to the smallest of them.
        min_neighbours = edges.groupBy(_NODE).agg(F.min(neighbour).alias(_LEAST))
        source = F.when(neighbour == F.col(_LEAST), node).otherwise(neighbour)
        new_edges = (
            lookup_join(edges, min_neighbours, _NODE)
            .select(source, _LEAST)
            .toDF(_NODE, _OTHER)
        )
        edges = materialize(new_edges.distinct())


def compute_pagerank(
    products: DataFrame,
    neighbours: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    max_passes: int = 100,
) -> DataFrame:
    """Compute PageRank on the neighbour graph, returning ``product_id, visit_share, listed_by``.

    With probability ``damping`` the random walk follows an edge, weighted by similarity.
    Otherwise, or at a dangling node, it teleports to a random product. Teleports contribute
    equally to every product, so scores stay unnormalized and are scaled to sum to 1 at the end.

    :param tolerance: stop once an iteration's largest relative score change is at most this.
    :param max_passes: raise if not converged after this many passes, each of several iterations.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must lie in [0, 1), not {damping}")
    transitions = _compute_transition_probabilities(products, neighbours)
    scores = products.select(PRODUCT, F.lit(1.0).alias(_VISITS))
    for _ in range(max_passes):
        iterates = scores
        for _ in range(_STEPS_PER_PASS):
            iterates = _step(iterates, transitions, damping)
        scores, max_change = _extrapolate_pagerank(materialize(iterates))
        if max_change <= tolerance:
            break
    else:
        raise RuntimeError(f"The walk did not settle within {max_passes} passes")
    total = scores.agg(F.sum(_VISITS)).first()[0]
    in_degrees = neighbours.groupBy(F.col(SIMILAR).alias(PRODUCT)).count()
    return scores.join(in_degrees, PRODUCT, "left").select(
        PRODUCT,
        (F.col(_VISITS) / total).alias("visit_share"),
        F.zeroifnull("count").alias("listed_by"),
    )


def _compute_transition_probabilities(
    products: DataFrame, neighbours: DataFrame
) -> DataFrame:
    """Compute edge probabilities. Zero-probability self-loops carry earlier iterates forward."""
    totals = neighbours.groupBy(PRODUCT).agg(F.sum(SIMILARITY).alias("total"))
    probability = (F.col(SIMILARITY) / F.col("total")).alias(_CHANCE)
    edges = neighbours.join(totals, PRODUCT).select(PRODUCT, SIMILAR, probability)
    return materialize(edges.union(products.select(PRODUCT, PRODUCT, F.lit(0.0))))


def _step(iterates: DataFrame, transitions: DataFrame, damping: float) -> DataFrame:
    """Append one power iteration to ``iterates``, which has one score column per iteration."""
    step_cols = iterates.columns[1:]
    is_self_loop = F.col(PRODUCT) == F.col(SIMILAR)
    previous_scores = [F.max(F.when(is_self_loop, F.col(name))) for name in step_cols]
    next_score = 1 - damping + damping * F.sum(F.col(step_cols[-1]) * F.col(_CHANCE))
    updated = (
        iterates.join(transitions, PRODUCT)
        .groupBy(SIMILAR)
        .agg(*previous_scores, next_score)
    )
    return updated.toDF(PRODUCT, *step_cols, f"step_{len(step_cols)}")


def _extrapolate_pagerank(iterates: DataFrame) -> tuple[DataFrame, float]:
    """Return the starting scores for the next pass and their maximum relative residual.

    The linear combination of iterates that minimizes the residual is much closer to the fixed
    point than the last iterate (reduced rank extrapolation; Sidi, 2008). It is used only if its
    residual is smaller, so convergence is never slower than plain power iteration.
    """
    step_cols = [F.col(name) for name in iterates.columns[1:]]
    deltas = [after - before for before, after in pairwise(step_cols)]
    dot_products = iterates.agg(
        *(F.zeroifnull(F.sum(a * b)) for a in deltas for b in deltas)
    ).first()
    gram = np.reshape(dot_products, (len(deltas), -1))
    regularized_gram = gram / (gram.max() or 1) + 1e-13 * np.eye(len(deltas))
    weights = np.linalg.solve(regularized_gram, np.ones(len(deltas)))

    def weighted_average(columns: list[Column]) -> Column:
        return sum(
            column * float(w / weights.sum()) for column, w in zip(columns, weights)
        )

    candidates = [
        (step_cols[-1], deltas[-1]),
        (weighted_average(step_cols[1:]), weighted_average(deltas)),
    ]
    residual_norms = iterates.agg(
        *(
            F.array(F.sum(F.abs(delta)), F.max(F.abs(F.try_divide(delta, score))))
            for score, delta in candidates
        )
    ).first()
    (_, max_change), (score, _) = min(
        zip(residual_norms, candidates), key=itemgetter(0)
    )
    return iterates.select(PRODUCT, score.alias(_VISITS)), max_change or 0.0
