import pytest
from pyspark.sql import functions as F

from basketrank import ItemSimilarity, RecommenderModel, make_recommender
from basketrank.queries import sql
from tests.shops import skewed_counts
from tests.support import (
    COUNTS_SCHEMA,
    PAIRS_SCHEMA,
    assert_same_table,
    customers,
    collect_ranked_lists,
    rows,
    run_sql_on_ratings,
    table,
)

# Expected (history_mean, weighted_avg) scores for unpurchased pairs in the small dataset.
EXPECTED_SCORES = {
    (1, "D"): (0.668710, 1.375562),
    (2, "C"): (0.907354, 1.466599),
    (2, "D"): (0.773861, 1.756668),
    (3, "B"): (0.729568, 2.088427),
    (4, "A"): (0.699868, 1.437500),
    (4, "C"): (0.577350, 1.333333),
    (6, "D"): (0.597246, 1.228560),
}


@pytest.fixture(scope="module")
def cosine(small_counts):
    return ItemSimilarity().fit(small_counts)


@pytest.mark.parametrize(
    ("column", "scoring"), list(enumerate(["history_mean", "weighted_avg"]))
)
def test_candidates_and_predictions_match_hand_computed_scores(
    spark, cosine, column, scoring
):
    model = cosine.copy({cosine.scoring: scoring})
    expected = pytest.approx(
        {pair: scores[column] for pair, scores in EXPECTED_SCORES.items()}, abs=1e-6
    )
    assert {row[:2]: row[2] for row in rows(model.candidates())} == expected
    predictions = model.transform(table(spark, list(EXPECTED_SCORES), PAIRS_SCHEMA))
    assert {row[:2]: row[2] for row in rows(predictions)} == expected


def test_short_lists_and_cold_start_customers_fall_back_to_popular_products(
    spark, cosine
):
    ranked_lists = collect_ranked_lists(
        cosine.recommend(customers(spark, 1, 2, 2, 3, 4, 5, 6, 9, None), k=2)
    )
    actual = {
        customer: "".join(products) for customer, products in ranked_lists.items()
    }
    assert actual == {1: "DE", 2: "CD", 3: "BE", 4: "AC", 5: "AB", 6: "DE", 9: "AB"}


def test_recommends_only_offered_products(spark, cosine):
    offers = table(spark, [("D",), ("E",), ("E",), ("UNSOLD",)], "product_id string")
    assert collect_ranked_lists(
        cosine.recommend(customers(spark, 2, 5), offers=offers)
    ) == {
        2: ["D", "E"],
        5: ["D"],
    }


def test_predictions_include_basis_and_contributor_count(spark, cosine):
    pairs = table(
        spark, [(2, "C"), (2, "E"), (2, "UNSOLD"), (None, "A"), (2, None)], PAIRS_SCHEMA
    )
    predictions = cosine.copy({cosine.scoring: "weighted_avg"}).predict(pairs)
    assert rows(
        predictions.select("basis", "contributors", F.round("prediction", 3))
    ) == [
        ("global", 0, 1.571),
        ("neighbours", 2, 1.467),
        ("none", 0, None),
        ("none", 0, None),
        ("product", 0, 1.0),
    ]


@pytest.mark.parametrize("name", ["popularity", "cosine"])
def test_supports_custom_column_names_and_id_types(spark, name):
    plays = [("ann", 10, 1.0), ("ann", 9, 1.0), ("ann", 3, 1.0), ("bo", 3, 1.0)]
    plays += [("bo", 9, float("nan")), ("bo", None, 1.0), (None, 4, 1.0)]
    plays = table(spark, plays, "listener string, track int, plays double")
    recommender = make_recommender(
        name, customerCol="listener", productCol="track", targetCol="plays"
    )
    recommendations = recommender.fit(plays).recommend()
    assert recommendations.columns == ["listener", "track", "score", "rank"]
    assert collect_ranked_lists(recommendations) == {"bo": [9, 10]}


def test_save_and_load_preserves_params_and_recommendations(small_counts, tmp_path):
    model = ItemSimilarity(scoring="weighted_avg", maxNeighbours=2).fit(small_counts)
    model.save(str(tmp_path / "model"))
    loaded = RecommenderModel.load(str(tmp_path / "model"))
    assert (loaded.getScoring(), loaded.getOrDefault("maxNeighbours")) == (
        "weighted_avg",
        2,
    )
    assert all(
        str(tmp_path) in path
        for df in loaded.tables.values()
        for path in df.inputFiles()
    )
    assert rows(loaded.recommend()) == rows(model.recommend())


def test_results_do_not_depend_on_partitioning(spark):
    counts = table(spark, skewed_counts(4), COUNTS_SCHEMA).withColumn(
        "v", F.col("purchase_count") / 7
    )
    pearson = ItemSimilarity(measure="pearson", targetCol="v")
    first, second = (pearson.fit(counts.repartition(n)) for n in (1, 7))
    assert rows(first.neighbours) == rows(second.neighbours)
    assert rows(first.candidates()) == rows(second.candidates())


def test_results_do_not_depend_on_ansi_or_arrow_settings(
    small_counts, cosine, configure
):
    expected = rows(cosine.recommend())
    configure(
        {
            "spark.sql.ansi.enabled": False,
            "spark.sql.execution.arrow.useLargeVarTypes": True,
        }
    )
    assert rows(ItemSimilarity().fit(small_counts).recommend()) == expected


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("name", ["popularity", "cosine"])
def test_plans_for_large_skewed_input_match_reference_sql(spark, name):
    counts = skewed_counts(5)
    build_sql = sql.popularity_lists if name == "popularity" else sql.similarity_lists
    expected = run_sql_on_ratings(
        build_sql("FROM given", "SELECT range AS u FROM range(45)"), counts
    )
    model = make_recommender(name).fit(table(spark, counts, COUNTS_SCHEMA))
    assert_same_table(model.recommend(customers(spark, *range(45))).toArrow(), expected)


def test_rejects_invalid_arguments(small_counts, cosine):
    with pytest.raises(ValueError, match="Unknown model 'jaccard'"):
        make_recommender("jaccard")
    with pytest.raises(TypeError, match="maxNeighbors"):
        ItemSimilarity(maxNeighbors=5)
    with pytest.raises(ValueError, match="Unknown measure"):
        ItemSimilarity(measure="jaccard").fit(small_counts)
    with pytest.raises(ValueError, match="k must be positive"):
        cosine.recommend(k=0)
    with pytest.raises(ValueError, match="cannot be cut"):
        cosine.with_fewer_neighbours(51)
