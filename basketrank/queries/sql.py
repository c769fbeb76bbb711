"""Building blocks for the DuckDB SQL reference implementation of each query.

The tests compare query results against these statements. They are deliberately brute force,
self-joining purchase histories and cross-joining customers with the catalogue. The library never
runs them.

Each block is a ``SELECT`` over CTEs defined by :func:`statement`. Throughout, ``u`` is a
customer, ``i`` and ``j`` are products, ``r`` is a target value and ``s`` is a similarity.
"""

from collections.abc import Iterable


def statement(select: str, **ctes: str) -> str:
    """Prefix ``select`` with materialized CTEs, defined in the given order."""
    definitions = ",\n".join(
        f"{name} AS MATERIALIZED ({query})" for name, query in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM ({select})"


def union(statements: Iterable[str]) -> str:
    """Combine the statements with ``UNION ALL``."""
    return "\nUNION ALL\n".join(f"({query})" for query in statements)


def fixed_point(value: str, decimals: int = 9) -> str:
    """Convert ``value`` to fixed point: scale by ``10 ** decimals`` and round half-up."""
    return f"floor(({value}) * 1e{decimals} + 0.5)"


def pieces(source: str = "purchases", where: str = "true") -> str:
    """Explode known customers' baskets into one row per item, adding ``u`` and ``i``."""
    return f"""
        SELECT *, customer_id AS u, unnest(string_split(products, '|')) AS i
        FROM {source} WHERE customer_id IS NOT NULL AND {where}"""


def counts(source: str = "purchases", where: str = "true") -> str:
    """Select ``u, i, r``, where ``r`` is the purchase count."""
    return f"SELECT u, i, count(*) AS r FROM ({pieces(source, where)}) GROUP BY u, i"


def scaled(source: str) -> str:
    """Min-max scale ``r`` per product, dropping constant products.

    Selects ``u, i, r`` along with the numerator (``above``) and denominator (``span``) of ``r``.
    """
    return f"""
        SELECT u, i, above / span AS r, above, span FROM (
            SELECT u, i, r - min(r) OVER w AS above, max(r) OVER w - min(r) OVER w AS span
            FROM ({source}) WINDOW w AS (PARTITION BY i))
        WHERE span > 0"""


def pair_hash(seed: int = 42) -> str:
    """Build the seeded hash expression that assigns the pair ``u, i`` to train or test."""
    return f"('0x' || substr(md5('{seed}:' || u || ':' || i), 1, 8))::BIGINT"


def is_held_out(seed: int = 42) -> str:
    """Build a predicate that is true when the pair ``u, i`` is in the 20% holdout."""
    return f"{pair_hash(seed)} <= {0x33333333}"


COUNTS = counts()
PURCHASE_DUMMY = f"SELECT u, i, 1 AS r FROM ({COUNTS})"
SCALED = scaled(COUNTS)
RATINGS_BY_TARGET = {
    "purchase_count": COUNTS,
    "purchase_dummy": PURCHASE_DUMMY,
    "scaled_purchase_freq": SCALED,
}

PAIR_HASH = pair_hash()
HELD_OUT = is_held_out()
SPLIT_LABEL = f"CASE WHEN {HELD_OUT} THEN 'test' ELSE 'train' END"

TARGET_CUSTOMERS = (
    "SELECT DISTINCT customer_id AS u FROM target_customers WHERE u IS NOT NULL"
)


def train(source: str) -> str:
    """Select the training pairs from ``source``."""
    return f"SELECT * FROM ({source}) WHERE NOT {HELD_OUT}"


def held_out(source: str) -> str:
    """Select the test pairs from ``source``."""
    return f"SELECT * FROM ({source}) WHERE {HELD_OUT}"


# Requires a ``ratings`` CTE.
PRODUCT_STATS = """
    SELECT i, count(*) AS buyers, sum(r) AS total, avg(r) AS mean, sum(r * r::DOUBLE) AS squares
    FROM ratings GROUP BY i"""

_SIMILARITIES = {
    "cosine": "sum(a.r * b.r) / sqrt(any_value(p.squares) * any_value(q.squares))",
    "cosine_corated": "sum(a.r * b.r) / sqrt(sum(a.r * a.r) * sum(b.r * b.r))",
    "pearson": "CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END",
}


def neighbours(
    measure: str = "cosine", max_neighbours: int = 50, min_support: int = 1
) -> str:
    """Select each product's nearest neighbours from ``ratings`` as ``i, j, s, support, rank``."""
    return f"""
        SELECT *, row_number() OVER (PARTITION BY i ORDER BY {fixed_point("s")} DESC, j)::INT AS rank
        FROM (
            SELECT a.i, b.i AS j, {_SIMILARITIES[measure]} AS s, count(*) AS support
            FROM ratings a JOIN ratings b ON a.u = b.u AND a.i <> b.i
            JOIN ({PRODUCT_STATS}) p ON p.i = a.i JOIN ({PRODUCT_STATS}) q ON q.i = b.i
            GROUP BY a.i, b.i)
        WHERE isfinite(s) AND {fixed_point("s")} > 0 AND support >= {min_support}
        QUALIFY rank <= {max_neighbours}"""


def candidates(links: str, history: str = "ratings") -> str:
    """Score each neighbour ``j`` of ``u``'s purchases by history mean and weighted average."""
    return f"""
        SELECT u, j, count(*) AS contributors, sum(term) AS total, max(term) AS largest,
               first(i ORDER BY term DESC, i) AS because_of,
               sum(term) / 1e9 / any_value(size) AS history_mean,
               sum(term) / sum({fixed_point("s")}) AS weighted_avg
        FROM (
            SELECT *, {fixed_point("s * r")} AS term
            FROM (SELECT u, i, r, count(*) OVER (PARTITION BY u) AS size FROM {history})
            JOIN ({links}) USING (i))
        GROUP BY u, j"""


def similarity_lists(
    ratings: str = COUNTS,
    audience: str = TARGET_CUSTOMERS,
    links: str = neighbours(),
    history: str = "SELECT * FROM ratings",
    scoring: str = "history_mean",
    offered: str = "h.u IS NULL",
    k: int = 10,
) -> str:
    """Select the top ``k`` recommendations from a similarity model fitted on ``ratings``.

    Output columns: ``customer_id, product_id, score, rank``.
    """
    sort_key = (
        "c.total" if scoring == "history_mean" else fixed_point("c.weighted_avg", 6)
    )
    query = f"""
        SELECT a.u AS customer_id, p.i AS product_id, coalesce(c.{scoring}, 0) AS score,
               row_number() OVER (
                   PARTITION BY a.u
                   ORDER BY c.u IS NULL, coalesce({sort_key}, p.buyers) DESC, p.i)::INT AS rank
        FROM ({audience}) a CROSS JOIN ({PRODUCT_STATS}) p
        LEFT JOIN ({candidates(links, "history")}) c ON c.u = a.u AND c.j = p.i
        LEFT JOIN history h ON h.u = a.u AND h.i = p.i
        WHERE {offered} QUALIFY rank <= {k}"""
    return statement(query, ratings=ratings, history=history)


def popularity_lists(
    ratings: str = COUNTS, audience: str = TARGET_CUSTOMERS, score: str = "mean"
) -> str:
    """Select the top 10 recommendations from a popularity model fitted on ``ratings``.

    Output columns: ``customer_id, product_id, score, rank``.
    """
    query = f"""
        SELECT u AS customer_id, i AS product_id, {score} AS score,
               row_number() OVER (PARTITION BY u ORDER BY {fixed_point(score)} DESC, i)::INT AS rank
        FROM ({audience}) CROSS JOIN ({PRODUCT_STATS}) ANTI JOIN ratings USING (u, i)
        QUALIFY rank <= 10"""
    return statement(query, ratings=ratings)


def concat_lists(recommendations: str) -> str:
    """Aggregate ranked rows into a pipe-delimited ``recommended_products`` string per customer."""
    return f"""
        SELECT customer_id, string_agg(product_id, '|' ORDER BY rank) AS recommended_products
        FROM ({recommendations}) GROUP BY customer_id"""


def concat_lists_for(audience: str, recommendations: str) -> str:
    """Apply :func:`concat_lists` for each ``audience`` customer, defaulting to an empty string."""
    return f"""
        SELECT u AS customer_id, coalesce(recommended_products, '') AS recommended_products
        FROM ({audience}) LEFT JOIN ({concat_lists(recommendations)}) ON u = customer_id"""


def lookup_responses(recommendations: str) -> str:
    """Left join each distinct lookup request to its customer's recommendations."""
    return f"""
        SELECT DISTINCT request_id, customer_id, recommended_products IS NOT NULL AS found,
               recommended_products
        FROM lookup_requests LEFT JOIN ({concat_lists(recommendations)}) USING (customer_id)"""


def predictions(ratings: str, pairs: str, measure: str = "cosine") -> str:
    """Score ``pairs(u, i)`` with each predictor fitted on ``ratings``."""
    query = f"""
        SELECT asked.*, coalesce(contributors, 0) AS contributors, p.i IS NOT NULL AS sold,
               coalesce(mean, (SELECT avg(r) FROM ratings)) AS popularity,
               coalesce(c.history_mean, 0) AS history_mean,
               coalesce(c.weighted_avg, mean, (SELECT avg(r) FROM ratings)) AS weighted_avg
        FROM ({pairs}) asked LEFT JOIN ({PRODUCT_STATS}) p ON p.i = asked.i
        LEFT JOIN ({candidates(neighbours(measure))}) c ON c.u = asked.u AND c.j = asked.i"""
    return statement(query, ratings=ratings)


def customers_of(pairs: str) -> str:
    """Select the distinct customers ``u`` from ``pairs``."""
    return f"SELECT DISTINCT u FROM ({pairs})"


def ranking_metrics(
    recommendations: str, holdout: str, min_cutoff: int = 10, max_cutoff: int = 10
) -> str:
    """Select ``u, cutoff, held_out, hits, precision, recall`` for every holdout customer."""
    return f"""
        SELECT u, cutoff::INT AS cutoff, count(*) AS held_out,
               count(*) FILTER (rank <= cutoff) AS hits,
               hits / cutoff AS precision, hits / held_out AS recall
        FROM ({holdout}) LEFT JOIN ({recommendations}) ON customer_id = u AND product_id = i
        CROSS JOIN generate_series({min_cutoff}, {max_cutoff}) cutoffs(cutoff)
        GROUP BY u, cutoff"""


MEAN_PRECISION_RECALL = "avg(precision) AS precision, avg(recall) AS recall"


def csv_records(
    files_table: str, required_headers: str = "['CustomerID', 'StockCode']"
) -> str:
    """Parse a table of CSV files into ``file_name, problem, customer_id, products`` records."""
    field_pattern = '"(?:[^"]|"")*"|[^",]*'

    def parse_fields(line: str) -> str:
        unquote_expr = (
            """CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END"""
        )
        return f"[{unquote_expr} FOR f IN regexp_extract_all({line} || ',', '({field_pattern}),', 1)]"

    return statement(
        rf"""
        SELECT file_name, nullif(fields[list_position(header, 'StockCode')], '') AS products,
               fields[list_position(header, 'CustomerID')] AS id,
               try_cast(regexp_extract(id, '^([0-9]{{1,18}})(\.0)?$', 1) AS BIGINT) AS customer_id,
               CASE WHEN NOT list_has_all(header, {required_headers}) THEN 'no_column'
                    WHEN NOT sound OR len(fields) <> len(header) THEN 'malformed'
                    WHEN id <> '' AND customer_id IS NULL THEN 'bad_id' END AS problem
        FROM parsed""",
        texts=rf"""
        SELECT file_name, [line FOR line IN regexp_split_to_array(
                   regexp_replace(csv_text, '^\x{{FEFF}}', ''), '\r?\n') IF line <> ''] AS lines
        FROM {files_table}""",
        parsed=f"""
        SELECT file_name, {parse_fields("head")} AS header, {parse_fields("line")} AS fields,
               regexp_full_match(line, '({field_pattern})(,({field_pattern}))*') AS sound
        FROM (SELECT file_name, lines[1] AS head, unnest(lines[2:]) AS line FROM texts)""",
    )
