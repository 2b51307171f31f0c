"""Queries that load the catalog from bestseller lists and sample books from it."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from shelflake.operators import catalog, sampling
from shelflake.operators.books import sales_around_listings
from shelflake.operators.popularity import opening_decay
from shelflake.plans.catalog import load_catalog
from shelflake.queries.inputs import LINES_CTE, REPORT_DAY, UNITS_EXPR, Tables
from shelflake.session import new_work_path
from shelflake.sources.catalog_store import CatalogStore

_ENTRIES_CTE = """
entries AS (
    SELECT * RENAME (primary_isbn13 AS isbn)
    FROM (
        SELECT fetch_id, fetch_date, list_name, generate_subscripts(listed, 1)::INT AS entry_no,
            unnest(listed, recursive := true)
        FROM (
            SELECT *, from_json(if(json_valid(body), body, NULL) -> '$.results.books', '[{
                "primary_isbn13": "VARCHAR", "title": "VARCHAR", "author": "VARCHAR",
                "price": "VARCHAR", "rank": "INTEGER", "weeks_on_list": "INTEGER"}]') AS listed
            FROM bestseller_lists WHERE http_status = 200
        )
    )
    WHERE primary_isbn13 <> ''
)"""


def bestseller_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned and scored entries of the ingested bestseller lists, before any merge."""
    parsed = catalog.parse_fetches(Tables(spark, data_dir).fetches)
    return catalog.clean_entries(catalog.explode_list_entries(parsed))


BESTSELLER_ENTRIES_SQL = rf"""
WITH {_ENTRIES_CTE},
stripped AS (
    SELECT * REPLACE (
        regexp_replace(coalesce(title, ''), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS title,
        regexp_replace(coalesce(author, ''), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS author
    )
    FROM entries
)
SELECT fetch_id, entry_no, list_name, isbn,
    if(title <> upper(title) OR title = lower(title), title, array_to_string(
        [run[1] || lower(run[2:]) FOR run IN regexp_extract_all(title, '\pL+|\PL+')], '')) AS title,
    author,
    CASE
        WHEN list_name ILIKE '%science-fiction%' THEN 'Sci-Fi'
        WHEN regexp_matches(lower(list_name), 'nonfiction|business|advice') THEN 'Non-Fiction'
        WHEN list_name ILIKE '%fiction%' THEN 'Fiction'
        WHEN regexp_matches(lower(list_name), 'children|picture') THEN 'Children'
        ELSE 'Fiction'
    END AS genre,
    nullif(try_cast(price AS DOUBLE), 0) AS listed_price,
    greatest(40 - coalesce(rank, 0), 5)::DOUBLE AS base_popularity,
    least(coalesce(weeks_on_list, 0) / 4, 100) AS real_world_popularity
FROM stripped
"""


def bestseller_fetch_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses that a catalog load would skip, so those fetches can be retried."""
    return catalog.skipped_fetches(
        catalog.parse_fetches(Tables(spark, data_dir).fetches)
    )


BESTSELLER_FETCH_PROBLEMS_SQL = """
SELECT fetch_id, fetch_date, list_name, http_status,
    CASE
        WHEN http_status <> 200 THEN 'failed'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
        WHEN coalesce(json_array_length(doc, '$.results.books'), 0) = 0 THEN 'empty'
    END AS problem
FROM (SELECT *, if(json_valid(body), body, NULL) AS doc FROM bestseller_lists)
WHERE problem IS NOT NULL
"""


def catalog_load(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Upsert the listed books into a stored catalog, and return the full catalog."""
    tables = Tables(spark, data_dir)
    store = CatalogStore(spark, new_work_path(spark, "catalog"))
    store.seed(tables.books, None, closed_through=day - timedelta(days=1))
    load_catalog(store, tables.fetches, day)
    return store.books()


CATALOG_LOAD_SQL = f"""
WITH incoming AS (
    SELECT *, ('0x' || md5('0:' || isbn)[:13])::BIGINT / 2 ** 52 AS luck
    FROM ({BESTSELLER_ENTRIES_SQL})
    QUALIFY row_number() OVER (PARTITION BY isbn ORDER BY fetch_id DESC, entry_no DESC) = 1
),
ranges(genre, low, high) AS (
    VALUES ('Fiction', 2499, 3299), ('Non-Fiction', 2499, 3499), ('Children', 699, 1299),
        ('Sci-Fi', 1499, 2299)
)
SELECT i.isbn, i.title, i.author, i.genre,
    coalesce(listed_price, (low + floor(luck * (high - low + 1))) / 100) AS price,
    if(b.isbn IS NULL, false, is_classic) AS is_classic, i.base_popularity, i.real_world_popularity,
    if(b.isbn IS NULL, 0, sales_popularity) AS sales_popularity, DATE '{REPORT_DAY}' AS last_updated
FROM incoming i JOIN ranges r ON r.genre = i.genre LEFT JOIN books b ON b.isbn = i.isbn
UNION ALL
SELECT * FROM books WHERE isbn NOT IN (SELECT isbn FROM incoming)
"""


def bestseller_rank_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a book's units sold in the week before and the week after each bestseller listing."""
    tables = Tables(spark, data_dir)
    entries = catalog.explode_list_entries(catalog.parse_fetches(tables.fetches))
    return sales_around_listings(entries, tables.sales)


BESTSELLER_RANK_SALES_SQL = f"""
WITH {LINES_CTE}, {_ENTRIES_CTE},
listings AS (
    SELECT fetch_date, isbn, count(DISTINCT list_name) AS list_count, min(rank) AS best_rank,
        fetch_date = min(fetch_date) OVER (PARTITION BY isbn) AS is_new
    FROM entries GROUP BY fetch_date, isbn
)
SELECT *,
    (SELECT {UNITS_EXPR} FROM sales s
        WHERE s.isbn = l.isbn AND business_date - fetch_date BETWEEN -7 AND -1) AS units_before,
    (SELECT {UNITS_EXPR} FROM sales s
        WHERE s.isbn = l.isbn AND business_date - fetch_date BETWEEN 0 AND 6) AS units_after
FROM listings l
"""


def catalog_genre_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's sampling weight within its genre, after the opening decay."""
    weighted = sampling.add_sampling_weights(
        opening_decay(Tables(spark, data_dir).books)
    )
    weight_columns = ["weight", "genre_books", "genre_weight", "pick_share"]
    return weighted.select("isbn", "genre", "real_world_popularity", *weight_columns)


CATALOG_GENRE_WEIGHTS_SQL = """
SELECT isbn, genre, opened AS real_world_popularity, weight, count(*) OVER kin AS genre_books,
    sum(weight) OVER kin AS genre_weight, weight / genre_weight AS pick_share
FROM (
    SELECT *, if(real_world_popularity < 0, 0, real_world_popularity * 0.97) AS opened,
        greatest(coalesce(base_popularity + opened + sales_popularity, 1), 1) AS weight
    FROM books
)
WINDOW kin AS (PARTITION BY genre)
"""


def weighted_book_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Sample one book per request from the requested genre, weighted by popularity."""
    tables = Tables(spark, data_dir)
    return sampling.weighted_sample(tables.requests, tables.books, seed)
