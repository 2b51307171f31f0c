"""Derive a book's genre and price from its bestseller listing."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    conv,
    floor,
    lit,
    lower,
    md5,
    nullif,
    substring,
    when,
)

# Maps keywords in a list name to genres. The first match wins.
GENRE_KEYWORDS = {
    "science-fiction": "Sci-Fi",
    "nonfiction": "Non-Fiction",
    "business": "Non-Fiction",
    "advice": "Non-Fiction",
    "fiction": "Fiction",
    "children": "Children",
    "picture": "Children",
}
DEFAULT_GENRE = "Fiction"

# Minimum and maximum retail price per genre, used to impute missing prices.
PRICE_RANGES = {
    "Fiction": (24.99, 32.99),
    "Non-Fiction": (24.99, 34.99),
    "Children": (6.99, 12.99),
    "Sci-Fi": (14.99, 22.99),
    "Fantasy": (18.99, 29.99),
    "Photography": (29.99, 49.99),
    "Travel": (24.99, 39.99),
}
DEFAULT_PRICE_RANGE = (14.99, 29.99)


def map_genre(list_name: Column) -> Column:
    """Map a bestseller list name to a genre."""
    name = lower(list_name)
    matches = [
        when(name.contains(keyword), genre) for keyword, genre in GENRE_KEYWORDS.items()
    ]
    return coalesce(*matches, lit(DEFAULT_GENRE))


def fill_price(price: Column, genre: Column, isbn: Column, seed: int = 0) -> Column:
    """Impute a null or zero price by sampling from the genre's range, in whole cents.

    Sampling uses the MD5 hash of the seed and ISBN, so prices are deterministic across loads
    and reproducible in any database.
    """
    digest = md5(concat(lit(f"{seed}:"), isbn))
    fraction = conv(substring(digest, 1, 13), 16, 10).cast("long") / 16**13

    def sample(min_price: float, max_price: float) -> Column:
        min_cents = round(min_price * 100)
        max_cents = round(max_price * 100)
        return (min_cents + floor(fraction * (max_cents - min_cents + 1))) / 100

    by_genre = [
        when(genre == name, sample(*bounds)) for name, bounds in PRICE_RANGES.items()
    ]
    return coalesce(nullif(price, lit(0.0)), *by_genre, sample(*DEFAULT_PRICE_RANGE))
