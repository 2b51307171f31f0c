"""Book performance metrics: bestseller lists, conversion funnels, returns and unsold books.

Every function aggregates events to one row per book, or per book and date, before any join or
window. This keeps bestsellers from skewing the shuffle.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    desc,
    explode,
    lag,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from shelflake.functions.aggregates import to_cents, safe_divide, total, sum_if
from shelflake.functions.baskets import basket_isbns
from shelflake.functions.dates import LOOKBACK_DAYS, week_start
from shelflake.functions.text import fold_text
from shelflake.operators.events import (
    counts_by_event_type,
    filter_events_by_type,
    get_line_items_by_type,
)
from shelflake.operators.joins import add_group_aggregates
from shelflake.operators.ordered import PrecedingSum
from shelflake.operators.periods import filter_date_range
from shelflake.operators.ranking import add_global_rank, get_top_k_per_group
from shelflake.operators.reports import preaggregate_sales
from shelflake.schemas import (
    BROWSE,
    CUSTOMER_EVENT_TYPES,
    INVENTORY_ADJUSTMENT,
    PURCHASE,
    RETURN,
)
from shelflake.session import materialize


def conversion_funnel(bronze: DataFrame) -> DataFrame:
    """Count browse, cart, purchase and return events per book and compute conversion rates."""
    return (
        _explode_event_books(bronze, *CUSTOMER_EVENT_TYPES)
        .groupBy("isbn")
        .agg(*counts_by_event_type())
        .withColumn("cart_rate", safe_divide("cart_count", "browse_count"))
        .withColumn("purchase_rate", safe_divide("purchase_count", "cart_count"))
    )


def unsold_books(
    bronze: DataFrame,
    books: DataFrame,
    as_of_date: date,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return catalog books unsold in the lookback window, with last sale date and browse count."""
    start_date = as_of_date - timedelta(days=lookback_days)
    event_type = col("event_type")
    business_date = col("business_date")
    events = bronze.filter(
        (business_date <= as_of_date)
        & ((event_type == PURCHASE) | (business_date >= start_date))
    )
    book_activity = (
        _explode_event_books(events, PURCHASE, BROWSE)
        .groupBy("isbn")
        .agg(
            F.max(when(event_type == PURCHASE, business_date)).alias("last_sold"),
            count_if(event_type == BROWSE).alias("browse_count"),
        )
    )
    return (
        books.select("isbn", "genre", "sales_popularity")
        .join(book_activity, "isbn", "left")
        .filter(col("last_sold").isNull() | (col("last_sold") < start_date))
        .fillna({"browse_count": 0})
    )


def return_rates(bronze: DataFrame, books: DataFrame) -> DataFrame:
    """Compute units returned per unit sold for each book and for its genre."""
    is_purchase = col("event_type") == PURCHASE
    book_totals = (
        get_line_items_by_type(bronze, PURCHASE, RETURN)
        .filter(col("isbn").isNotNull())
        .groupBy("isbn")
        .agg(
            sum_if(is_purchase, "quantity").alias("units_sold"),
            sum_if(~is_purchase, "quantity").alias("units_returned"),
        )
        .join(books.select("isbn", "genre"), "isbn", "left")
    )
    with_genre_totals = add_group_aggregates(
        book_totals,
        ["genre"],
        genre_sold=F.sum("units_sold"),
        genre_returned=F.sum("units_returned"),
    )
    return with_genre_totals.select(
        "isbn",
        "genre",
        "units_sold",
        "units_returned",
        safe_divide("units_returned", "units_sold").alias("return_rate"),
        safe_divide("genre_returned", "genre_sold").alias("genre_return_rate"),
    )


def classify_abc(
    sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank books by revenue and assign ABC classes by the revenue share of higher-ranked books."""
    revenues = (
        preaggregate_sales(sales.filter(col("isbn").isNotNull()), ["isbn"])
        .select("isbn", to_cents(col("line_total")).alias("own"))
        .filter(col("own") > 0)
    )
    book_cents = col("own")
    preceding_cents = col("above")
    total_cents = col("overall")
    ranked = add_global_rank(
        revenues, [book_cents.desc(), "isbn"], above=PrecedingSum(book_cents)
    )
    abc_class = (
        when(preceding_cents * 100 < total_cents * a_percent, "A")
        .when(preceding_cents * 100 < total_cents * b_percent, "B")
        .otherwise("C")
    )
    return ranked.withColumn("overall", ranked.agg(F.sum(book_cents)).scalar()).select(
        "isbn",
        (book_cents / 100).alias("revenue"),
        "place",
        ((preceding_cents + book_cents) / total_cents).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def weekly_bestsellers(
    sales: DataFrame, books: DataFrame, top_k: int = 15
) -> DataFrame:
    """Return the top-selling books per week and genre, with last week's rank and weeks on list."""
    week = col("week_start")
    weekly_sales = (
        sales.filter(col("business_date").isNotNull())
        .groupBy(week_start(col("business_date")).alias("week_start"), "isbn")
        .agg(F.sum("quantity").alias("units"))
        .filter(col("units") > 0)
        .join(books.select("isbn", "genre").dropna(), "isbn")
    )
    bestsellers = get_top_k_per_group(
        weekly_sales, ["week_start", "genre"], [desc("units"), "isbn"], top_k
    )
    book_window = Window.partitionBy("isbn").orderBy(week)
    listed_last_week = lag(week).over(book_window) == date_sub(week, 7)
    return bestsellers.select(
        "*",
        when(listed_last_week, lag("place").over(book_window)).alias("last_place"),
        row_number().over(book_window).alias("weeks_on_list"),
    )


def sales_by_work(sales: DataFrame, books: DataFrame) -> DataFrame:
    """Aggregate sales across editions with the same title and author, ignoring case and spacing.

    A book with no title or no author is treated as a separate work.
    """
    title, author = col("title"), col("author")
    has_title_and_author = (title != "") & (author != "")
    editions = books.select(
        "isbn", fold_text(title).alias("title"), fold_text(author).alias("author")
    ).withColumn(
        "unnamed_isbn", when(has_title_and_author, None).otherwise(col("isbn"))
    )
    return (
        editions.join(preaggregate_sales(sales, ["isbn"]), "isbn", "left")
        .groupBy("title", "author", "unnamed_isbn")
        .agg(
            F.min("isbn").alias("work_isbn"),
            count("*").alias("edition_count"),
            total("quantity").alias("units"),
            total("line_total").alias("revenue"),
        )
        .drop("title", "author", "unnamed_isbn")
    )


def find_catalog_mismatches(sales: DataFrame, books: DataFrame) -> DataFrame:
    """Find sold ISBNs that are missing from the catalog or differ from it in title or genre."""
    catalog = books.select("isbn", struct("title", "genre").alias("listed"))
    in_catalog = col("listed").isNotNull()
    mismatch_counts = [
        sum_if(in_catalog & ~col(name).eqNullSafe(col("listed")[name]), "lines").alias(
            f"{name}_mismatches"
        )
        for name in ("title", "genre")
    ]
    return (
        sales.filter(col("isbn").isNotNull())
        .groupBy("isbn", "title", "genre")
        .agg(count("*").alias("lines"), total("line_total").alias("revenue"))
        .join(catalog, "isbn", "left")
        .groupBy("isbn", in_catalog.alias("in_catalog"))
        .agg(
            F.sum("lines").alias("line_count"),
            *mismatch_counts,
            F.sum("revenue").alias("revenue"),
        )
        .filter(
            ~col("in_catalog") | (col("title_mismatches") + col("genre_mismatches") > 0)
        )
    )


def sales_around_listings(
    entries: DataFrame, sales: DataFrame, days: int = 7
) -> DataFrame:
    """Sum a book's units sold in the ``days`` before and after each bestseller listing.

    The listing date is the first day of the period counted in ``units_after``.
    """
    first_listed_date = F.min("fetch_date").over(Window.partitionBy("isbn"))
    listings = materialize(
        entries.groupBy("fetch_date", "isbn")
        .agg(
            count_distinct("list_name").alias("list_count"),
            F.min("rank").alias("best_rank"),
        )
        .withColumn("is_new", col("fetch_date") == first_listed_date)
    )
    date_bounds = date_sub(F.min("fetch_date"), days), date_add(
        F.max("fetch_date"), days - 1
    )
    daily_sales = preaggregate_sales(
        filter_date_range(sales, *listings.agg(*date_bounds).first()),
        ["isbn", "business_date"],
    )
    offset = col("offset")
    return (
        listings.withColumn("offset", explode(sequence(lit(-days), lit(days - 1))))
        .withColumn("business_date", date_add("fetch_date", offset))
        .join(daily_sales, ["isbn", "business_date"], "left")
        .groupBy(*listings.columns)
        .agg(
            sum_if(offset < 0, "quantity").alias("units_before"),
            sum_if(offset >= 0, "quantity").alias("units_after"),
        )
    )


def inventory_balance(bronze: DataFrame) -> DataFrame:
    """Compute daily stock movements and the cumulative net change per store and book."""
    column_by_event_type = {
        INVENTORY_ADJUSTMENT: "adjusted_units",
        PURCHASE: "sold_units",
        RETURN: "returned_units",
    }
    keys = ["store_id", "isbn", "business_date"]
    unit_sums = [
        sum_if(col("event_type") == event_type, "quantity").alias(name)
        for event_type, name in column_by_event_type.items()
    ]
    movements = get_line_items_by_type(bronze, *column_by_event_type).dropna(
        subset=[*keys, "quantity"]
    )
    net_change = col("adjusted_units") + col("returned_units") - col("sold_units")
    window = Window.partitionBy("store_id", "isbn").orderBy("business_date")
    return (
        movements.groupBy(*keys)
        .agg(*unit_sums)
        .withColumn("balance", F.sum(net_change).over(window))
    )


def _explode_event_books(bronze: DataFrame, *event_types: str) -> DataFrame:
    """Explode events of the given types into one row per distinct ISBN in each basket."""
    events = filter_events_by_type(bronze, *event_types)
    return events.withColumn("isbn", explode(basket_isbns(col("items"))))
