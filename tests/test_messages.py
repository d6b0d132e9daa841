"""Payment messages, rewinds of consumer groups and topics with new partitions."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from logloom.functions.murmur import murmur2
from logloom.operators import payments
from logloom.operators.repartition import repartition_topics
from logloom.plans import logs as plans
from logloom.sources.log import LOG_SCHEMA, KafkaLog, LogTable, TlsSettings, log_table
from logloom.sources.tables import read_table
from tests.conftest import sf_dir


def log_of(spark, values, topic="payments"):
    day = dt.datetime(2026, 3, 2, 12)
    rows = [(None, value, topic, 0, offset, day, 0) for offset, value in enumerate(values)]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def test_odd_payments(spark):
    # Made-up messages: amounts as text and as numbers, and every way of being unreadable.
    good = [b'{"amount":"1.50","currency":"eur","status":"x"}', b'{"status":"x","amount":-0.25,"currency":"EUR"}',
            b'{"amount":1234567890123456789012.01,"currency":"Eur","status":"x","more":[1]}']
    bad = {b'{"amount":1.505,"currency":"EUR","status":"x"}': "no readable amount",
           b'{"amount":"1,5","currency":"EUR","status":"x"}': "no readable amount",
           b'{"amount":1,"currency":5,"status":"x"}': "no currency",
           b'{"amount":1,"currency":"EUR","status":null}': "no status",
           b'{"amount":1,"currency":"EUR","status":"x"} more': "not a JSON object",
           b'{"amount":1,"currency":"EUR","status":"x"},{}': "not a JSON object",
           b'[{"amount":1,"currency":"EUR","status":"x"}]': "not a JSON object",
           b'{"amount":1': "not a JSON object", b"": "not a JSON object", b"\xff{}": "not valid UTF-8"}
    parsed = payments.parse_payments(log_of(spark, [*good, None, *bad]))
    total = payments.daily_payment_totals(parsed).collect()
    assert [tuple(r) for r in total] == [(dt.date(2026, 3, 2), "EUR", "x", 3, Decimal("1234567890123456789013.26"))]
    assert {bytes(r.value): r.reason for r in payments.unreadable_payments(parsed).collect()} == bad


def test_unreadable_payments_are_kept(spark, scratch):
    plans.daily_payment_totals(spark, sf_dir("0.1"), quarantine=f"{scratch}/q")
    kept = spark.read.parquet(f"{scratch}/q")
    assert kept.count() > 0 and kept.where("reason is null or offset is null").count() == 0


@pytest.mark.parametrize("key,expected", [
    (b"21", -973932308), (b"foobar", -790332482), (b"a-little-bit-long-string", -985981536), (b"abc", 479470107)])
def test_producer_hash(spark, key, expected):
    got = spark.createDataFrame([(key,)], "k binary").select(murmur2(F.col("k"))).first()[0]
    assert got == expected % 2 ** 32


@pytest.mark.parametrize("max_group_rows", [1_000_000, 0])
def test_new_partitions_keep_records_and_order(spark, max_group_rows):
    log = log_table(sf_dir("0.01")).read(spark)
    rows = repartition_topics(log, 5, max_group_rows).collect()
    old = {(r.topic, r.partition, r.offset): (r.key, r.value, r.timestamp) for r in log.collect()}
    assert {(r.topic, r.source_partition, r.source_offset): (r.key, r.value, r.timestamp) for r in rows} == old
    assert len(rows) == len(old)
    places, last, homes = {}, {}, {}
    for r in sorted(rows, key=lambda r: r.offset):
        places.setdefault((r.topic, r.partition), []).append(r.offset)
        assert last.get((r.topic, r.source_partition, r.partition), -1) < r.source_offset
        last[r.topic, r.source_partition, r.partition] = r.source_offset
        if r.key is not None:
            assert homes.setdefault(bytes(r.key), r.partition) == r.partition
    assert all(offsets == list(range(len(offsets))) for offsets in places.values())
    assert {p for _, p in places} == set(range(5))


def test_publishing_to_a_table_or_a_broker(spark, scratch):
    d = sf_dir("0.001")
    sink = LogTable(f"{scratch}/log")
    rows = plans.repartition_topics(spark, d, 3, sink)
    assert rows.count() == sink.read(spark).count() > 0
    options = KafkaLog("b:9092", tls=TlsSettings("t.jks", "k.jks"), extra=(("kafka.linger.ms", "5"),)).publish_options()
    assert options["kafka.bootstrap.servers"] == "b:9092" and options["kafka.enable.idempotence"] == "true"
    assert options["kafka.security.protocol"] == "SSL" and options["kafka.linger.ms"] == "5"
