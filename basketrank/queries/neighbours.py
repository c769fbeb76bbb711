"""Item-to-item similarity queries that return each product's 50 nearest neighbours."""

from pyspark.sql import DataFrame, SparkSession

from basketrank.models import ItemSimilarity
from basketrank.operators.ratings import Ratings
from basketrank.queries import inputs, sql


def _neighbours(
    spark: SparkSession, data_dir: str, recommender: ItemSimilarity
) -> DataFrame:
    return recommender.find_neighbours(Ratings.of(inputs.counts(spark, data_dir)))


def _neighbours_sql(pairs_sql: str, ratings_sql: str = sql.COUNTS) -> str:
    columns = "i AS product_id, j AS similar_id, s AS similarity, support, rank"
    return sql.statement(f"SELECT {columns} FROM ({pairs_sql})", ratings=ratings_sql)


def cosine_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nearest neighbours by cosine similarity of purchase counts."""
    return _neighbours(spark, data_dir, ItemSimilarity(measure="cosine"))


COSINE_NEIGHBOURS_SQL = _neighbours_sql(sql.neighbours("cosine"))


def cosine_corated_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nearest neighbours by cosine similarity over customers who bought both products."""
    return _neighbours(spark, data_dir, ItemSimilarity(measure="cosine_corated"))


COSINE_CORATED_NEIGHBOURS_SQL = _neighbours_sql(sql.neighbours("cosine_corated"))


def pearson_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nearest neighbours by Pearson correlation of common buyers' purchase counts."""
    return _neighbours(spark, data_dir, ItemSimilarity(measure="pearson"))


PEARSON_NEIGHBOURS_SQL = _neighbours_sql(sql.neighbours("pearson"))


def cosine_neighbours_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cosine neighbours using each customer's top 100 products by purchase count.

    A minimum support of 2 filters out chance co-occurrences. The cap is a modelling choice that
    limits the influence of heavy buyers. No other query applies one.
    """
    return _neighbours(
        spark, data_dir, ItemSimilarity(maxProductsPerCustomer=100, minSupport=2)
    )


COSINE_NEIGHBOURS_CAPPED_SQL = _neighbours_sql(
    sql.neighbours("cosine", min_support=2),
    f"FROM ({sql.COUNTS}) QUALIFY row_number() OVER (PARTITION BY u ORDER BY r DESC, i) <= 100",
)
