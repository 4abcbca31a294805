"""Tests for the Kafka and MongoDB adapters, using fake data sources that record how they are called.

The host names are placeholders, and no connections are made to them.
"""

import json
import uuid
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from reviewtone.sources.batches import BatchTable
from reviewtone.sources.stores import MongoCollection, open_store
from reviewtone.sources.topics import (
    FolderTopic,
    KafkaTopic,
    open_topic,
    publish_reviews,
)
from reviewtone.streaming.scoring import score_topic
from tests.support import make_table_df


@pytest.fixture
def written(spark, tmp_path):
    """Register the fake ``stand_in`` source and return a function that lists the options and rows written to it."""
    output_dir = str(tmp_path)

    def serialize_value(value) -> str:
        return value.isoformat() if isinstance(value, datetime) else value.decode()

    class RecordingWriter(DataSourceWriter):
        def __init__(self, options):
            self.options = options

        def write(self, rows):
            for row in rows:
                record = json.dumps(
                    [self.options, row.asDict()], default=serialize_value
                )
                Path(output_dir, f"{uuid.uuid4()}.row").write_text(record)
            return WriterCommitMessage()

    class FakeMongoReader(DataSourceReader):
        def __init__(self, options):
            self.options = options

        def read(self, partition):
            yield (
                None,
                None,
                None,
                None,
                json.dumps(self.options),
                None,
                None,
                2.0,
                None,
                7,
                0,
            )

    class FakeKafkaStreamReader(SimpleDataSourceStreamReader):
        """Emits one message at offset 7 of partition 2, with the reader's options as its review text."""

        def __init__(self, options):
            payload = json.dumps({"reviewText": json.dumps(options)}).encode()
            self.record = (2, 7, datetime(2024, 3, 1, tzinfo=UTC), payload)

        def initialOffset(self):
            return {"offset": 7}

        def read(self, start):
            return self.readBetweenOffsets(start, {"offset": 8}), {"offset": 8}

        def readBetweenOffsets(self, start, end):
            return iter([self.record] * (end["offset"] - start["offset"]))

    class FakeDataSource(DataSource):
        @classmethod
        def name(cls):
            return "stand_in"

        def schema(self):
            return "partition int, offset bigint, timestamp timestamp, value binary"

        def writer(self, schema, overwrite):
            return RecordingWriter(dict(self.options))

        def reader(self, schema):
            return FakeMongoReader(dict(self.options))

        def simpleStreamReader(self, schema):
            return FakeKafkaStreamReader(dict(self.options))

    spark.dataSource.register(FakeDataSource)
    return lambda: [json.loads(path.read_text()) for path in tmp_path.glob("*.row")]


def test_scoring_from_kafka_upserts_documents_by_partition_and_offset(
    spark, model, written, tmp_path
):
    topic = KafkaTopic(
        spark,
        "broker.invalid:9092",
        options={"maxOffsetsPerTrigger": "500"},
        format="stand_in",
    )
    scored, rejects = (
        BatchTable(spark, f"{tmp_path}/{name}") for name in ("scored", "rejects")
    )
    score_topic(model, topic, scored, rejects.write, f"{tmp_path}/checkpoint").step()
    # A streaming sink cannot access data sources registered from Python, so write the batch outside the stream.
    store = MongoCollection(spark, "mongodb://store.invalid", format="stand_in")
    store.write(spark.read.parquet(f"{scored.path}/batch_id=0"), 0)

    ((write_options, document),) = written()
    connection = {
        "connection.uri": "mongodb://store.invalid",
        "database": "sentiment",
        "collection": "predictions",
    }
    assert write_options == connection | {
        "operationtype": "replace",
        "idfieldlist": "_id",
        "upsertdocument": "true",
    }
    assert (document["_id"], document["topic_partition"], document["topic_offset"]) == (
        2 * 2**48 + 7,
        2,
        7,
    )
    assert json.loads(document["review_text"]) == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "reviews",
        "startingoffsets": "latest",
        "failondataloss": "false",
        "minpartitions": str(spark.sparkContext.defaultParallelism),
        "maxoffsetspertrigger": "500",
    }
    assert json.loads(store.read().first().review_text) == connection


def test_micro_batches_from_kafka_are_bounded_by_default(
    spark, model, written, tmp_path
):
    topic = KafkaTopic(spark, "broker.invalid:9092", format="stand_in")
    store = BatchTable(spark, f"{tmp_path}/store")
    score_topic(model, topic, store, store.write, f"{tmp_path}/checkpoint").step()
    assert int(json.loads(store.read().first().review_text)["maxoffsetspertrigger"]) > 0


def test_publishing_to_kafka_sends_values_without_keys(spark, written):
    topic = KafkaTopic(spark, "broker.invalid:9092", format="stand_in")
    assert (
        publish_reviews(
            make_table_df(spark, "reviews", [{"review_text": "été"}]), topic
        )
        == 1
    )
    ((options, record),) = written()
    assert options == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "topic": "reviews",
    }
    assert list(record) == ["value"]
    assert json.loads(record["value"])["reviewText"] == "été"


def test_uri_scheme_selects_adapter(spark):
    servers = "a.invalid:1,b.invalid:2"
    assert open_topic(spark, f"kafka://{servers}/news") == KafkaTopic(
        spark, servers, "news"
    )
    assert open_topic(spark, "kafka://a.invalid:1").name == "reviews"
    assert open_topic(spark, "hdfs:///topic") == FolderTopic(spark, "hdfs:///topic")
    assert open_store(spark, "mongodb://store.invalid") == MongoCollection(
        spark, "mongodb://store.invalid"
    )
    assert isinstance(open_store(spark, "hdfs:///store"), BatchTable)
