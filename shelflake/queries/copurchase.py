"""Market basket analysis of books that are bought together."""

from pyspark.sql import DataFrame, SparkSession

from shelflake.operators import copurchase
from shelflake.queries.inputs import Tables

_BASKETS_CTE = """
members AS MATERIALIZED (
    SELECT basket, unnest(list_distinct([item.isbn FOR item IN items])) AS isbn
    FROM (SELECT *, row_number() OVER () AS basket FROM raw_events WHERE event_type = 'purchase')
),
singles AS (SELECT isbn, count(*) AS n FROM members GROUP BY isbn),
pairs AS (
    SELECT a, b, shared, x.n AS n_a, y.n AS n_b
    FROM (
        SELECT x.isbn AS a, y.isbn AS b, count(*) AS shared
        FROM members x JOIN members y ON x.basket = y.basket AND x.isbn <> y.isbn GROUP BY ALL
    )
    JOIN singles x ON x.isbn = a JOIN singles y ON y.isbn = b
)"""


def books_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of books that co-occur in purchase baskets, with their lift."""
    return copurchase.find_copurchased_pairs(_load_baskets(spark, data_dir))


BOOKS_BOUGHT_TOGETHER_SQL = f"""
WITH {_BASKETS_CTE}
SELECT a AS isbn_a, b AS isbn_b, shared AS pair_baskets, n_a AS baskets_a, n_b AS baskets_b,
    shared * (SELECT count(DISTINCT basket) FROM members) / (n_a * n_b) AS lift
FROM pairs WHERE a < b AND shared >= 2
"""


def frequent_book_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of up to three books in purchase baskets, as bundle candidates."""
    return copurchase.find_frequent_itemsets(_load_baskets(spark, data_dir))


FREQUENT_BOOK_SETS_SQL = f"""
WITH {_BASKETS_CTE},
triples AS (
    SELECT x.isbn AS i, y.isbn AS j, z.isbn AS k, count(*) AS n
    FROM members x
    JOIN members y ON x.basket = y.basket AND x.isbn < y.isbn
    JOIN members z ON y.basket = z.basket AND y.isbn < z.isbn
    GROUP BY ALL HAVING n >= 3
)
SELECT i AS isbn_1, j AS isbn_2, k AS isbn_3, 3 AS set_size, n AS basket_count,
    n / least(ij.shared, ik.shared, jk.shared) AS confidence
FROM triples
JOIN pairs ij ON ij.a = i AND ij.b = j
JOIN pairs ik ON ik.a = i AND ik.b = k
JOIN pairs jk ON jk.a = j AND jk.b = k
UNION ALL
SELECT a, b, NULL, 2, shared, shared / least(n_a, n_b) FROM pairs WHERE a < b AND shared >= 3
UNION ALL
SELECT isbn, NULL, NULL, 1, n, NULL FROM singles WHERE n >= 3
"""


def copurchase_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components in the graph of frequently co-purchased books."""
    return copurchase.cluster_copurchased_books(_load_baskets(spark, data_dir))


COPURCHASE_GROUPS_SQL = f"""
WITH RECURSIVE {_BASKETS_CTE},
links AS MATERIALIZED (
    SELECT a, b FROM pairs WHERE shared >= 2 AND shared * 20 >= n_a AND shared * 20 >= n_b
),
reached(isbn, origin) AS (
    SELECT isbn, isbn FROM singles
    UNION
    SELECT b, origin FROM reached JOIN links ON a = isbn AND origin < b
)
SELECT isbn, min(origin) AS group_isbn, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY isbn
"""


def copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's PageRank in the co-purchase graph."""
    return copurchase.compute_pagerank(_load_baskets(spark, data_dir))


COPURCHASE_RANK_SQL = f"""
WITH RECURSIVE {_BASKETS_CTE},
flows AS MATERIALIZED (
    SELECT a, b, shared / sum(shared) OVER (PARTITION BY a) AS share,
        count(*) OVER (PARTITION BY b) AS links
    FROM pairs
    UNION ALL
    SELECT isbn, isbn, 0, 0 FROM singles WHERE isbn NOT IN (SELECT a FROM pairs)
),
ranks(step, isbn, neighbour_count, score) AS (
    SELECT 0, isbn, 0::BIGINT, 1 / count(*) OVER () FROM singles
    UNION ALL
    SELECT step + 1, b, links, 0.85 * sum(score * share)
        + (0.15 + 0.85 * sum(if(links = 0, sum(score), 0)) OVER ()) / count(*) OVER ()
    FROM ranks JOIN flows ON a = isbn WHERE step < 20 GROUP BY step, b, links
)
SELECT isbn, neighbour_count, score FROM ranks WHERE step = 20
"""


def _load_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return copurchase.purchase_baskets(Tables(spark, data_dir).bronze)
