"""Expressions over an event's ``items`` array. A null basket returns null unless noted."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_size,
    coalesce,
    greatest,
    lit,
)


def basket_total(items: Column) -> Column:
    """Return the basket total, rounded to the cent. Negative quantities count as 0."""

    def add_item(acc: Column, item: Column) -> Column:
        return acc + coalesce(item.price, lit(0.0)) * greatest(item.quantity, lit(0))

    return F.round(aggregate(items, lit(0.0), add_item), 2)


def basket_units(items: Column) -> Column:
    """Sum the item quantities, including negative ones."""
    return aggregate(
        items["quantity"],
        lit(0).cast("long"),
        lambda acc, quantity: acc + coalesce(quantity, lit(0)),
    )


def basket_isbns(items: Column) -> Column:
    """Return the distinct non-null ISBNs."""
    return array_except(items["isbn"], array(lit(None).cast("string")))


def basket_lines(items: Column) -> Column:
    """Count the Silver rows a basket explodes into. A null or empty basket produces one row."""
    return greatest(array_size(items["quantity"]), lit(1))
