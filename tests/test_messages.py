"""Parsing, encoding and checking of messages. The corrupted ones are made up for the tests."""

import json
import random

import pytest

from shelflake import schemas
from shelflake.operators.catalog import explode_list_entries, parse_fetches
from shelflake.operators.events import enrich_events, parse_events
from shelflake.operators.messages import profile_message_fields, validate_messages
from shelflake.plans.quarantine import quarantine_messages
from shelflake.queries.inputs import Tables
from shelflake.queries.messages import PARSED_MESSAGES_CTE, encode_event_messages
from shelflake.queries.streams import bronze_ingest_stream
from shelflake.sources import topic
from tests.compare import assert_rows_equal, collect_sorted_rows, sql_over
from tests.rows import (
    DEFAULT_DATE,
    serialize_event,
    event,
    make_fetch,
    create_df,
    item,
    make_message,
)

SALE_EVENT = event(items=["A", "B"], store_name='Caf\u00e9 "N"')
SALE_FIELDS = {name: SALE_EVENT[name] for name in schemas.EVENT.names}
NULL_FIELDS = dict.fromkeys(SALE_FIELDS)


def create_messages_df(spark, payloads):
    return create_df(
        spark,
        [make_message(n, payload) for n, payload in enumerate(payloads)],
        schemas.MESSAGE,
    )


def parsed(spark, payloads) -> list[dict]:
    events = (
        parse_events(create_messages_df(spark, payloads))
        .orderBy("kafka_offset")
        .drop("kafka_offset")
    )
    return events.toArrow().to_pylist()


def test_payload_other_than_single_strict_json_object_parses_to_nulls(spark):
    valid_json = serialize_event(SALE_EVENT)
    payloads = [
        None,
        "",
        "null",
        "7",
        f"[{valid_json}]",
        valid_json[:-1],
        valid_json + " x",
        valid_json + valid_json,
    ]
    payloads += [
        "{'event_type': 'browse'}",
        '{"event_type": "browse", "total_amount": NaN}',
    ]
    payloads += [
        f"{valid_json},{valid_json}",
        f'{valid_json},"more":1',
        b'{"event_type": "br\xffowse"}',
    ]
    assert parsed(spark, payloads) == [NULL_FIELDS] * len(payloads)


def test_json_injection_cannot_escape_parsing_wrapper(spark):
    valid_json = serialize_event(SALE_EVENT)
    suffixes = [
        '],"x":[1',
        '],"intact":true} junk',
        f'],"documents":[{valid_json}',
        ',{"intact":true}]}',
    ]
    payloads = [valid_json + suffix for suffix in suffixes]
    assert parsed(spark, payloads) == [NULL_FIELDS] * len(payloads)
    validated = validate_messages(
        create_messages_df(spark, payloads), create_df(spark, [], schemas.STORE)
    )
    assert {row.reason for row in validated.collect()} == {"unreadable"}
    assert profile_message_fields(create_messages_df(spark, payloads)).isEmpty()
    valid_fetch = make_fetch(1, "fiction", [{"primary_isbn13": "A"}])
    fetches = [
        valid_fetch | {"body": valid_fetch["body"] + suffix} for suffix in suffixes
    ]
    assert explode_list_entries(
        parse_fetches(create_df(spark, fetches, schemas.LIST_FETCH))
    ).isEmpty()


def test_parses_integral_quantities_and_timestamps_without_seconds(spark):
    items = [item(quantity=quantity) for quantity in (2.0, 2.5, -1e2, 1e30)]
    messages = create_messages_df(
        spark, [serialize_event(SALE_EVENT, items=items, timestamp="2026-03-07T08:00")]
    )
    row = enrich_events(parse_events(messages)).first()
    assert ([i.quantity for i in row["items"]], row.business_date) == (
        [2, None, -100, None],
        DEFAULT_DATE,
    )
    validated = validate_messages(messages, create_df(spark, [], schemas.STORE))
    assert validated.first().reason == "bad_timestamp"


def test_fuzzed_message_parses_if_and_only_if_valid_json_object(spark):
    rng = random.Random(1)
    valid_json = serialize_event(SALE_EVENT, till={"lane": [1, None]})
    payloads = []
    for _ in range(4000):
        index = rng.randrange(len(valid_json))
        replacement = rng.choice(["", *'{}[]",: \\x\t'])
        payloads.append(
            valid_json[:index] + replacement + valid_json[index + rng.randrange(3) :]
        )

    def is_json_object(payload):
        try:
            return isinstance(json.loads(payload), dict)
        except ValueError:
            return False

    actual = parsed(spark, payloads)
    assert [
        p
        for p, row in zip(payloads, actual)
        if (row != NULL_FIELDS) != is_json_object(p)
    ] == []


@pytest.mark.parametrize("name", ["items", "total_amount", "loyalty_member"])
def test_type_mismatch_nulls_only_affected_field(spark, name):
    invalid_values = ["unknown", "", {"a": [1]}, [5, item()], [[item()], item()]]
    actual = parsed(
        spark,
        [serialize_event(SALE_EVENT, **{name: value}) for value in invalid_values],
    )
    assert actual == [SALE_FIELDS | {name: None}] * len(invalid_values)


def test_type_mismatch_nulls_only_affected_item_field(spark):
    input_items = [
        item("A", price="n/a"),
        item("B", quantity=2**40),
        None,
        item("C", quantity=[1]),
    ]
    expected = [
        item("A", price=None),
        item("B", quantity=None),
        None,
        item("C", quantity=None),
    ]
    assert parsed(spark, [serialize_event(SALE_EVENT, items=input_items)]) == [
        SALE_FIELDS | {"items": expected}
    ]


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_bronze_ingest_matches_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    bronze = bronze_ingest_stream(spark, data_dir)
    assert bronze.schema == schemas.BRONZE
    assert bronze.filter("ingest_ts IS NULL").isEmpty()
    actual = bronze.drop("ingest_ts")
    sql = f"WITH {PARSED_MESSAGES_CTE} SELECT {', '.join(actual.columns)} FROM parsed"
    assert_rows_equal(actual, sql_over(data_dir).sql(sql))


def test_published_messages_decode_to_stored_events(spark, awkward_dir):
    published = encode_event_messages(spark, awkward_dir)
    stored = Tables(spark, awkward_dir).bronze.select(
        *schemas.EVENT.names, "kafka_offset"
    )
    documents = [
        (json.loads(payload), offset)
        for offset, payload in collect_sorted_rows(published)
    ]
    assert {tuple(document) for document, _ in documents} == {
        tuple(schemas.EVENT.names)
    }
    assert_rows_equal(
        stored, [(*document.values(), offset) for document, offset in documents]
    )
    assert_rows_equal(parse_events(published), stored)


def test_every_message_is_either_valid_or_quarantined_unchanged(
    spark, awkward_dir, tmp_path
):
    tables = Tables(spark, awkward_dir)
    join_keys = ["kafka_partition", "kafka_offset"]
    valid, quarantined = quarantine_messages(
        tables.messages, tables.stores, str(tmp_path)
    )
    invalid = tables.messages.join(valid, join_keys, "left_anti")
    assert valid.count() + quarantined.count() == tables.messages.count()
    assert_rows_equal(
        quarantined.select(*join_keys, "value"), invalid.select(*join_keys, "value")
    )
    assert valid.select(*schemas.EVENT.names).schema == schemas.EVENT
    assert quarantined.select("reason").distinct().count() == 5


def test_field_profile_uses_last_value_of_duplicate_key(spark):
    payloads = [
        '{"a": 1, "A": "1", "a": [], "b": {"x": 1, "x": 2}, "c" : -1.5e+3, "": "null"}'
    ]
    profile = profile_message_fields(create_messages_df(spark, payloads)).select(
        "field_name", "json_type"
    )
    expected = {"a": "array", "A": "string", "b": "object", "c": "number", "": "string"}
    assert_rows_equal(profile, list(expected.items()))


def test_kafka_options_start_from_earliest_and_tolerate_data_loss():
    options = topic.build_kafka_options(
        "kafka://one.example:9092,two.example:9092/events"
    )
    assert options["kafka.bootstrap.servers"] == "one.example:9092,two.example:9092"
    assert (options["subscribe"], options["startingOffsets"]) == ("events", "earliest")
    assert options["failOnDataLoss"] == "false"
    with pytest.raises(ValueError):
        topic.build_kafka_options("kafka://one.example:9092")


def test_kafka_records_are_converted_to_message_schema(spark):
    schema = "key binary, value binary, partition int, offset long, timestamp timestamp"
    records = spark.createDataFrame([], schema)
    assert topic.from_kafka_records(records).schema == schemas.MESSAGE
