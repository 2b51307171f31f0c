"""Parse CSV dumps of the catalog tables into typed rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    inline,
    lit,
    octet_length,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from shelflake import schemas
from shelflake.functions.csv_text import (
    continues_field,
    field_fits,
    is_record,
    opens_field,
    parse_field,
    split_record,
)
from shelflake.operators.ordered import (
    PrecedingLast,
    PrecedingSum,
    add_running_aggregates_by_position,
)
from shelflake.operators.ranking import get_first_per_group
from shelflake.session import materialize

HEADER_START = "isbn,"
MAX_RECORD_BYTES = 16 << 20


def assemble_csv_records(lines: DataFrame) -> DataFrame:
    """Assemble file lines into CSV records with columns ``file``, ``record_id`` and ``csv_text``.

    A record's id is its byte offset. Whether a line starts inside a quoted field depends on all
    preceding lines, but each line either sets, toggles or preserves that quote state. The state
    can therefore be derived from running aggregates: the last line to set it and the toggles since.

    Lines following a quote that is never properly closed remain separate records, as do lines
    more than ``MAX_RECORD_BYTES`` past the start of the record.
    """
    line = col("line")
    offset = col("offset")
    toggle_count = col("flips")
    opens_quote = col("opens")
    continues_quote = col("continues")
    with_quote_flags = lines.withColumns(
        {"opens": opens_field(line), "continues": continues_field(line)}
    )

    def add_running_columns(df: DataFrame, **aggregates) -> DataFrame:
        return add_running_aggregates_by_position(
            materialize(df), ["file"], "position", **aggregates
        )

    with_offsets = add_running_columns(
        with_quote_flags,
        offset=PrecedingSum(octet_length(line) + 1),
        flips=PrecedingSum((opens_quote & ~continues_quote).cast("int")),
    )
    state_reset = when(
        opens_quote == coalesce(continues_quote, opens_quote),
        toggle_count + opens_quote.cast("int"),
    )
    in_quotes = (toggle_count + coalesce("fixed", lit(0))) % 2 == 1
    new_record_offset = when(~in_quotes | continues_quote.isNull(), offset)
    with_quote_state = add_running_columns(
        with_offsets, fixed=PrecedingLast(state_reset)
    ).withColumn("begins", new_record_offset)
    record_start = coalesce("begins", "began")
    record_text = regexp_replace(array_join("parts.line", "\n"), r"\r\z", "")
    merged_record = array(
        struct(col("start").alias("offset"), col("text").alias("line"))
    )
    return (
        add_running_columns(with_quote_state, began=PrecedingLast(col("begins")))
        .withColumn(
            "start",
            when(offset - record_start <= MAX_RECORD_BYTES, record_start).otherwise(
                offset
            ),
        )
        .groupBy("file", "start")
        .agg(sort_array(collect_list(struct("offset", "line"))).alias("parts"))
        .withColumn("text", record_text)
        .select(
            "file",
            inline(when(is_record(col("text")), merged_record).otherwise(col("parts"))),
        )
        .select("file", offset, regexp_replace(line, r"\r\z", ""))
        .toDF("file", "record_id", "csv_text")
        .filter(col("csv_text") != "")
    )


def parse_records(records: DataFrame, table: str) -> DataFrame:
    """Parse the non-header records of ``<table>.csv``, adding ``row`` and ``misfits`` columns.

    ``row`` holds the typed values, and is null if the record cannot be split into the table's
    fields. ``misfits`` lists the fields whose values do not match their schema type.
    """
    schema = schemas.CATALOG_TABLES[table]
    text, fields = col("csv_text"), col("fields")
    values = [parse_field(fields[f.name], f.dataType).alias(f.name) for f in schema]
    invalid_fields = [
        when(~field_fits(fields[f.name], f.dataType), f.name) for f in schema
    ]
    return (
        records.filter(
            (col("file_name") == f"{table}.csv") & ~text.startswith(HEADER_START)
        )
        # Explode a one-element array so downstream filters do not re-split the record per field.
        .withColumn("fields", explode(array(split_record(text, schema.names))))
        .withColumn("row", when(fields.isNotNull(), struct(*values)))
        .withColumn("misfits", array_compact(array(*invalid_fields)))
        .drop("fields")
    )


def build_catalog_from_dump(records: DataFrame) -> DataFrame:
    """Build the catalog from a dump, keeping the last record with a valid price for each ISBN."""
    parsed = parse_records(records, "books")
    valid_records = parsed.filter(
        col("row.isbn").isNotNull() & ~array_contains("misfits", "price")
    )
    books = valid_records.select("record_id", "row.*")
    return get_first_per_group(books, ["isbn"], [desc("record_id")]).drop("record_id")
