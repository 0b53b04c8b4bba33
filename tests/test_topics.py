"""Test topics backed by folders, catalog tables and Kafka. The broker address and credentials are fake."""

from unittest.mock import MagicMock

import pytest

from leadflow.sources.broker import BrokerTopic, connector_options, read_properties
from leadflow.sources.catalog import TableTopic
from leadflow.sources.topics import FolderTopic
from leadflow.storage import unique_name
from leadflow.streaming.relay import relay
from leadflow.streaming.runtime import await_queries
from tests.support import NOON, format_schema, create_messages_df, message, collect_rows

JAAS_CONFIG = "org.apache.kafka.common.security.plain.PlainLoginModule required username='made-up' password='a=b:c';"
PROPERTIES = {
    "bootstrap.servers": "broker.example:9092",
    "sasl.jaas.config": JAAS_CONFIG,
    "group.id": "agents",
}
KAFKA_OPTIONS = {
    "kafka.bootstrap.servers": "broker.example:9092",
    "kafka.sasl.jaas.config": JAAS_CONFIG,
    "kafka.security.protocol": "SASL_SSL",
    "kafka.sasl.mechanism": "PLAIN",
}


def read_message_ids(topic):
    return sorted(row.message_id for row in topic.read().collect())


@pytest.mark.parametrize(
    ("start", "received"), [("earliest", [1, 2, 3]), ("latest", [2, 3])]
)
def test_starting_offset_applies_only_to_first_run(spark, folder, start, received):
    source = FolderTopic(folder / "topic", start)
    sink = FolderTopic(folder / "copy")
    for message_id in (1, 2, 3):
        source.publish(
            create_messages_df(spark, message(message_id, None)), f"wave-{message_id}"
        )
        await_queries([relay(source, sink, folder / "position")])
    assert read_message_ids(sink) == received


def test_table_topic_publishes_idempotently_and_supports_streaming(spark, folder):
    table = TableTopic.declare_output(f"topic_{unique_name()}", folder / "it's a table")
    for delivery_id, message_id in [("first", 1), ("second", 2), ("first", 3)]:
        table.publish(
            create_messages_df(spark, message(message_id, "text")), delivery_id
        )
    sink = FolderTopic(folder / "copy")
    await_queries([relay(table, sink, folder / "position")])
    assert read_message_ids(table) == read_message_ids(sink) == [1, 2]
    assert spark.sql(f"SELECT count(raw_data) FROM {table.name}").first()[0] == 2


def test_rejects_path_traversal_sql_injection_and_invalid_starting_offset(
    spark, folder
):
    with pytest.raises(ValueError, match="may hold only"):
        FolderTopic(folder).publish(create_messages_df(spark), "../other")
    with pytest.raises(ValueError, match="plain SQL name"):
        TableTopic.declare_input("a; SELECT 1", folder)
    with pytest.raises(ValueError, match="start must be"):
        FolderTopic(folder, "newest")


def test_read_properties_handles_comments_escapes_and_line_continuations(tmp_path):
    lines = [
        "# comment \\",
        "! comment",
        "a = b=c",
        "long: one \\",
        "    two",
        r"k\ ey \u00e9\t\\",
        "flag",
    ]
    (tmp_path / "client.properties").write_text("\r\n".join(lines))
    assert read_properties(tmp_path / "client.properties") == {
        "a": "b=c",
        "long": "one two",
        "k ey": "é\t\\",
        "flag": "",
    }


def test_connector_options_preserve_jaas_config_and_enable_sasl_ssl():
    assert connector_options(PROPERTIES) == KAFKA_OPTIONS
    assert connector_options({"bootstrap.servers": "open.example:9092"}) == {
        "kafka.bootstrap.servers": "open.example:9092"
    }
    with pytest.raises(ValueError, match="bootstrap.servers"):
        connector_options({})


def test_kafka_records_map_to_messages_with_unique_ids(spark, folder):
    records = [(0, 7, NOON, "é".encode()), (1, 7, NOON, None), (1, 8, NOON, b"\xffx")]
    session = MagicMock()
    reader = session.readStream.options.return_value
    reader.format("kafka").load.return_value = spark.createDataFrame(
        records, "partition int, offset bigint, timestamp timestamp, value binary"
    )

    messages = collect_rows(
        BrokerTopic(session, "leads", PROPERTIES, messages_per_batch=50).stream(folder)
    )
    assert [row[1:] for row in sorted(messages)] == [
        (NOON, "é"),
        (NOON, None),
        (NOON, "�x"),
    ]
    assert len({row[0] for row in messages}) == 3
    session.readStream.options.assert_called_once_with(
        **KAFKA_OPTIONS,
        subscribe="leads",
        startingOffsets="latest",
        maxOffsetsPerTrigger=50,
    )


def test_broker_topic_publishes_keyless_utf8_records_with_acks_all(spark):
    mock_df = MagicMock()
    BrokerTopic(spark, "campaigns", PROPERTIES).publish(mock_df, "first")
    records_df = create_messages_df(spark, message(1, "é")).select(
        *mock_df.select.call_args.args
    )
    assert (format_schema(records_df), collect_rows(records_df)) == (
        "value binary",
        [("é".encode(),)],
    )
    mock_df.select.return_value.write.options.assert_called_once_with(
        **KAFKA_OPTIONS, **{"kafka.acks": "all"}, topic="campaigns"
    )


def test_skipped_backlog_records_only_last_batch_of_each_stream(spark, folder):
    source = FolderTopic(folder / "topic", "latest")
    sink = FolderTopic(folder / "copy")
    for batch_id in range(4):
        if batch_id == 3:
            await_queries([relay(source, sink, folder / "position")])
        source.publish(
            create_messages_df(spark, message(batch_id, None)), f"agent-{batch_id:010d}"
        )
    await_queries([relay(source, sink, folder / "position")])
    assert read_message_ids(sink) == [3]
    assert (folder / "position/skipped-backlog").read_bytes() == b"agent-0000000002"


def test_broker_topic_is_queryable_by_name_in_sql(spark):
    session = MagicMock()
    session.read.options.return_value.format("kafka").load.return_value = (
        spark.createDataFrame(
            [(0, 7, NOON, b"text")],
            "partition int, offset bigint, timestamp timestamp, value binary",
        )
    )
    BrokerTopic(session, "leads", PROPERTIES).name_in_sql("broker_leads")
    assert collect_rows(spark.sql("SELECT message_id, raw_data FROM broker_leads")) == [
        (7, "text")
    ]
    session.read.options.assert_called_once_with(
        **KAFKA_OPTIONS, subscribe="leads", startingOffsets="earliest"
    )
