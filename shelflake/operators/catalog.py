"""Build the book catalog from bestseller lists and diff catalog snapshots."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat_ws,
    desc,
    from_json,
    lit,
    nullif,
    posexplode_outer,
    struct,
    transform,
    when,
)

from shelflake import schemas
from shelflake.functions.json_text import parse_json_object
from shelflake.functions.listings import fill_price, map_genre
from shelflake.functions.scores import base_popularity, real_world_popularity
from shelflake.functions.text import (
    empty_to_null,
    normalize_title,
    parse_number,
    strip_space,
)
from shelflake.operators.ranking import get_first_per_group

HTTP_OK = 200
DESCRIPTIVE_COLUMNS = ("title", "author", "genre", "price")


def parse_fetches(fetches: DataFrame) -> DataFrame:
    """Replace each response's ``body`` with parsed ``entries``, noting failures in ``problem``."""
    succeeded = col("http_status") == HTTP_OK
    document = when(succeeded, parse_json_object(col("body"), schemas.LIST_DOCUMENT))
    # A single non-object entry nulls the typed array, so fall back to parsing each entry.
    raw_entries = parse_json_object(
        col("body"), schemas.RAW_LIST_DOCUMENT
    ).results.books
    fallback_entries = transform(
        raw_entries, lambda text: from_json(text, schemas.LIST_ENTRY)
    )
    entries = coalesce("document.results.books", when(succeeded, fallback_entries))
    skip_reason = (
        when(~succeeded, "failed")
        .when(col("document").isNull(), "unreadable")
        .when(coalesce(array_size("entries"), lit(0)) == 0, "empty")
    )
    parsed = fetches.withColumn("document", document).withColumn("entries", entries)
    return parsed.withColumn("problem", skip_reason).drop("body", "document")


def skipped_fetches(parsed: DataFrame) -> DataFrame:
    """Return responses with no entries, labelled ``failed``, ``unreadable`` or ``empty``."""
    return parsed.filter(col("problem").isNotNull()).drop("entries")


def explode_list_entries(parsed: DataFrame) -> DataFrame:
    """Return one row per entry that has an ISBN, with its position ``entry_no`` and list genre."""
    return (
        parsed.withColumn("genre", map_genre(col("list_name")))
        .select("*", posexplode_outer("entries").alias("index", "entry"))
        .withColumn("entry_no", col("index") + 1)
        .select("fetch_id", "entry_no", "fetch_date", "list_name", "genre", "entry.*")
        .withColumnRenamed("primary_isbn13", "isbn")
        .filter(col("isbn") != "")
    )


def clean_entries(entries: DataFrame) -> DataFrame:
    """Normalize each entry's text, parse its price and derive its two popularity scores."""
    text_columns = ("title", "author", "price")
    stripped = {name: strip_space(coalesce(name, lit(""))) for name in text_columns}
    return entries.withColumns(stripped).select(
        "fetch_id",
        "entry_no",
        "list_name",
        "isbn",
        normalize_title(col("title")).alias("title"),
        "author",
        "genre",
        nullif(parse_number(col("price")), lit(0.0)).alias("listed_price"),
        base_popularity(col("rank")).alias("base_popularity"),
        real_world_popularity(col("weeks_on_list")).alias("real_world_popularity"),
    )


def normalize_catalog(entries: DataFrame, as_of_date: date, seed: int = 0) -> DataFrame:
    """Build one catalog row per ISBN from its latest entry in load order."""
    latest = get_first_per_group(
        entries, ["isbn"], [desc("fetch_id"), desc("entry_no")]
    )
    initial_values = {
        "price": fill_price(col("listed_price"), col("genre"), col("isbn"), seed),
        "is_classic": lit(False),
        "sales_popularity": lit(0.0),
        "last_updated": lit(as_of_date),
    }
    return (
        clean_entries(latest).withColumns(initial_values).select(*schemas.BOOKS.names)
    )


def upsert_catalog(books: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` books by ISBN without deleting any rows.

    Existing books keep ``is_classic`` and ``sales_popularity``, which the lists do not provide.
    """
    old, new = col("old"), col("new")
    merged_columns = []
    for name in schemas.BOOKS.names[1:]:
        preferred, fallback = (
            (old, new) if name in ("is_classic", "sales_popularity") else (new, old)
        )
        merged_columns.append(
            when(preferred.isNotNull(), preferred[name])
            .otherwise(fallback[name])
            .alias(name)
        )
    return _join_old_and_new(books, incoming).select("isbn", *merged_columns)


def diff_catalog(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Return the inserts, deletes and updates needed to sync ``stored`` with ``current``.

    Scores are ignored because they change daily, and empty strings are treated as null. The
    ``new`` column holds the full current row.
    """
    old, new = col("old"), col("new")
    is_unchanged = {
        name: empty_to_null(old[name]).eqNullSafe(empty_to_null(new[name]))
        for name in ("title", "author", "genre")
    } | {"price": old.price.eqNullSafe(new.price)}
    changed_columns = concat_ws(
        ",", *[when(~is_unchanged[name], name) for name in DESCRIPTIVE_COLUMNS]
    )
    change_type = (
        when(old.isNull(), "insert")
        .when(new.isNull(), "delete")
        .when(changed_columns != "", "update")
    )
    return (
        _join_old_and_new(stored, current)
        .withColumn("change_type", change_type)
        .filter(col("change_type").isNotNull())
        .select(
            "isbn",
            "change_type",
            when(col("change_type") == "update", changed_columns).alias(
                "changed_columns"
            ),
            old.price.alias("old_price"),
            new.price.alias("new_price"),
            "new",
        )
    )


def apply_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge the output of :func:`diff_catalog` into the catalog it was computed against."""
    upserts = changes.filter(col("change_type") != "delete").select("new.*")
    return stored.join(changes, "isbn", "left_anti").unionByName(upserts)


def _join_old_and_new(old: DataFrame, new: DataFrame) -> DataFrame:
    book = struct(*schemas.BOOKS.names)
    return old.select("isbn", book.alias("old")).join(
        new.select("isbn", book.alias("new")), "isbn", "full"
    )
