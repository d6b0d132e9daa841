import json
import os

import pytest

from logloom.sources.log import EARLIEST, KafkaLog, seek_offsets
from logloom.streaming import app, jobs
from logloom.streaming.app import StreamSettings
from tests.conftest import sf_dir


def test_subscribe_seek_options_name_every_partition():
    starts = seek_offsets([("a", 0), ("a", 1), ("b", 0)], {("a", 1): 42})
    opts = KafkaLog(brokers="h:9092", topics=("a", "b"), start=starts).options()
    assert opts["subscribe"] == "a,b"
    assert json.loads(opts["startingOffsets"]) == {"a": {"0": EARLIEST, "1": 42}, "b": {"0": EARLIEST}}
    assert "endingOffsets" not in opts and opts["failOnDataLoss"] == "true"


def test_assign_and_bounded_batch_options():
    log = KafkaLog(brokers="h:9092", assign=(("a", 0), ("a", 1)), start={("a", 0): 0, ("a", 1): 0},
                   end={("a", 0): 100, ("a", 1): 100})
    opts = log.options(streaming=False)
    assert json.loads(opts["assign"]) == {"a": [0, 1]}
    assert json.loads(opts["endingOffsets"]) == {"a": {"0": 100, "1": 100}}
    assert "subscribe" not in opts


def test_tls_passwords_stay_out_of_text(monkeypatch):
    # Made-up secret for the test.
    monkeypatch.setenv("STORE_PW", "s3cret-made-up")
    settings = StreamSettings.from_mapping({
        "checkpoint": "/c", "target": "/t", "brokers": "h:9093", "topics": ["a"],
        "tls": {"truststore_location": "/trust.jks", "keystore_location": "/key.jks", "password_env": "STORE_PW"}})
    opts = settings.source().options()
    assert opts["kafka.security.protocol"] == "SSL"
    assert opts["kafka.ssl.keystore.password"] == "s3cret-made-up"
    assert "s3cret" not in repr(settings) and "s3cret" not in repr(settings.tls)


def test_app_runs_a_configured_job(spark, data01, scratch):
    conf = {"checkpoint": os.path.join(scratch, "c"), "target": os.path.join(scratch, "t"),
            "log_table": data01, "log_glob": "log_records.parquet", "trigger": None}
    path = os.path.join(scratch, "conf.json")
    with open(path, "w", encoding="utf-8") as fh:
        json.dump(conf, fh)
    app.main(["throughput", path])
    row = jobs.throughput_result(spark, conf["target"]).first()
    assert row.records > 0 and row.value_bytes > 0
    settings = app.StreamSettings.from_mapping({**conf, "connect": {"sqlite": os.path.join(scratch, "x.db")}})
    assert callable(settings.connection_factory())


def test_ledger_assigns_kafka_partitions():
    settings = StreamSettings.from_mapping({"checkpoint": "/c", "target": "/t", "brokers": "h:9092",
                                            "topics": ["a"]})
    opts = settings.source([("a", 0, 17), ("a", 3, 0)]).options()
    assert json.loads(opts["assign"]) == {"a": [0, 3]}
    assert json.loads(opts["startingOffsets"]) == {"a": {"0": 17, "3": 0}}


def test_cli_runs_a_named_job(spark, data01, scratch):
    import os

    from logloom import cli

    out = os.path.join(scratch, "topic_counts")
    cli.main(["logs.topic_counts", data01, out])
    assert spark.read.parquet(out).count() == 5


def test_rate_limit_reaches_the_source():
    kafka = StreamSettings.from_mapping({"checkpoint": "/c", "target": "/t", "brokers": "h:9092",
                                         "topics": ["a"], "max_per_trigger": 5000})
    assert kafka.source().options()["maxOffsetsPerTrigger"] == "5000"
    table = StreamSettings.from_mapping({"checkpoint": "/c", "target": "/t", "log_table": "/logs",
                                         "max_per_trigger": 2})
    assert table.source().max_files_per_trigger == 2


def test_seek_assign_and_committed_reads_from_configuration():
    conf = {"checkpoint": "/c", "target": "/t", "brokers": "h:9092", "topics": ["a", "b"], "partitions": {"a": 2, "b": 1},
            "start": {"a": {"1": 7}}, "committed_only": True}
    seek = StreamSettings.from_mapping(conf).source().options()
    assert json.loads(seek["startingOffsets"]) == {"a": {"0": -2, "1": 7}, "b": {"0": -2}}
    assert seek["subscribe"] == "a,b" and seek["kafka.isolation.level"] == "read_committed"
    assigned = StreamSettings.from_mapping({**conf, "assigned_only": True}).source().options()
    assert json.loads(assigned["assign"]) == {"a": [1]} and json.loads(assigned["startingOffsets"]) == {"a": {"1": 7}}


@pytest.mark.parametrize("job", ["event-windows", "window-offsets", "sliding-windows", "activity", "hourly-keys", "record-progress"])
def test_jobs_start_from_the_command_line(spark, scratch, job):
    conf = {"checkpoint": f"{scratch}/c", "target": f"{scratch}/out", "trigger": None, "log_table": sf_dir("0.001"),
            "log_glob": "log_records.parquet", "start": {"user.activity": {"0": 10}}, "assigned_only": job == "record-progress"}
    with open(f"{scratch}/conf.json", "w", encoding="utf-8") as fh:
        json.dump(conf, fh)
    app.main([job, f"{scratch}/conf.json"])
    assert os.listdir(f"{scratch}/out")
    if job == "record-progress":
        read = jobs.record_progress_result(spark, f"{scratch}/out")
        assert read.where("topic <> 'user.activity' or partition <> 0 or offset < 10").count() == 0 < read.count()
