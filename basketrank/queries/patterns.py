"""Co-purchase queries: product pairs, association rules, product families and PageRank."""

from pyspark.sql import DataFrame, SparkSession

from basketrank.models import ItemSimilarity
from basketrank.operators.copurchase import compute_pair_statistics, mine_triple_rules
from basketrank.operators.graph import find_product_families, compute_pagerank
from basketrank.queries import inputs, sql


def copurchase_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the support and dot product of every product pair with a common buyer."""
    return compute_pair_statistics(inputs.materialized_counts(spark, data_dir))


COPURCHASE_PAIRS_SQL = f"""
    SELECT a.i AS product_a, b.i AS product_b, count(*) AS support,
           sum(a.r * b.r)::BIGINT AS dot_product
    FROM ({sql.COUNTS}) a JOIN ({sql.COUNTS}) b ON a.u = b.u AND a.i < b.i GROUP BY ALL"""


def product_set_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules of the form: customers who bought X and Y also bought Z."""
    return mine_triple_rules(inputs.materialized_counts(spark, data_dir))


PRODUCT_SET_RULES_SQL = sql.statement(
    f"""
    SELECT x AS product_x, y AS product_y, i AS product_z, count(*) AS support,
           support / both_bought AS confidence, confidence / (buyers / n) AS lift
    FROM pairs JOIN ratings USING (u) JOIN ({sql.PRODUCT_STATS}) USING (i) CROSS JOIN everyone
    WHERE i NOT IN (x, y) GROUP BY x, y, i, both_bought, buyers, n
    HAVING support >= 5 AND 200 * support >= n AND 2 * support >= both_bought""",
    ratings=sql.COUNTS,
    everyone="SELECT count(DISTINCT u) AS n FROM ratings",
    pairs="""
    SELECT a.u, a.i AS x, b.i AS y, count(*) OVER (PARTITION BY a.i, b.i) AS both_bought
    FROM ratings a JOIN ratings b ON a.u = b.u AND a.i < b.i QUALIFY both_bought >= 5""",
)


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into connected components linked by strong co-purchase similarity."""
    return find_product_families(inputs.counts(spark, data_dir))


PRODUCT_FAMILIES_SQL = sql.statement(
    """
    WITH RECURSIVE reached(i, j) AS (
        SELECT DISTINCT i, i FROM ratings
        UNION SELECT reached.i, links.j FROM reached JOIN links ON links.i = reached.j)
    SELECT i AS product_id, min(j) AS family_id, count(*) OVER (PARTITION BY min(j)) AS family_size
    FROM reached GROUP BY i""",
    ratings=f"SELECT *, count(*) OVER (PARTITION BY i) AS buyers FROM ({sql.COUNTS})",
    links="""
    SELECT a.i, b.i AS j FROM ratings a JOIN ratings b ON a.u = b.u AND a.i <> b.i
    GROUP BY a.i, b.i, a.buyers, b.buyers
    HAVING count(*) >= 3 AND 100 * count(*) * count(*) >= 9 * a.buyers * b.buyers""",
)


def product_walk_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over the product similarity graph."""
    model = ItemSimilarity().fit(inputs.counts(spark, data_dir))
    return compute_pagerank(model.products, model.neighbours)
