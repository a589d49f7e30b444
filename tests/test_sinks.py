"""Sinks: file round trips, and store writers against file-backed fakes
(made up for the tests; no database or server is started)."""

import json
import os
import uuid
from collections import Counter

from comparing import rows_of
from pyspark import cloudpickle


from eventide.plans import sensor_sinks
from eventide.sinks import stores


def test_text_sink_round_trip(spark, sf001, tmp_path):
    folder = str(tmp_path / "text")
    lines = sensor_sinks.sensor_text_sink(spark, sf001, folder=folder)
    back = Counter(r[0] for r in spark.read.text(folder).collect())
    assert back == Counter(r.line for r in lines.collect())
    assert "SensorReading(" in next(iter(back))


def test_csv_sink_round_trip(spark, sf001, tmp_path):
    folder = str(tmp_path / "csv")
    got = rows_of(sensor_sinks.sensor_csv_sink(spark, sf001, folder=folder))
    want = rows_of(spark.read.parquet(f"{sf001}/sensor_readings.parquet")
                   .filter("id = 'sensor_1'").select("id", "temperature"))
    assert got == want


class FakeTable:
    """A made-up DB-API connection for tests: each row is a file named by its
    key, so that tasks and later connections see what was committed."""

    def __init__(self, folder):
        self.folder, self.pending, self.rowcount = folder, {}, 0

    def cursor(self):
        return self

    def execute(self, sql, params):
        updates = sql.startswith("UPDATE")
        value, key = params if updates else params[::-1]
        exists = key in self.pending or os.path.exists(os.path.join(self.folder, key))
        self.rowcount = int(exists) if updates else 1
        if not updates and exists:
            raise ValueError(f"duplicate key {key}")
        if self.rowcount:
            self.pending[key] = value

    def commit(self):
        for key, value in self.pending.items():
            with open(os.path.join(self.folder, key), "w") as f:
                json.dump(value, f)
        self.pending = {}

    def close(self):
        pass


def _stored(folder):
    return {key: json.load(open(os.path.join(folder, key))) for key in os.listdir(folder)}


def test_relational_rows_are_inserted_then_updated(spark, tmp_path):
    for temps in ({"a": 1.0, "b": 2.0}, {"b": 3.0, "c": 4.0}):
        rows = spark.createDataFrame(list(temps.items()), "id STRING, temp DOUBLE")
        stores.jdbc_upsert(rows, lambda: FakeTable(str(tmp_path)), "sensor_temp", "id", "temp")
    assert _stored(str(tmp_path)) == {"a": 1.0, "b": 3.0, "c": 4.0}


def test_latest_temperature_is_the_last_known_reading(spark, sf001, tmp_path):
    want = {}
    readings = spark.read.parquet(f"{sf001}/sensor_readings.parquet").select("id", "seq", "temperature")
    for r in sorted(readings.collect(), key=lambda r: r.seq):
        if r.temperature is not None:
            want[r.id] = r.temperature
    latest = sensor_sinks.sensor_jdbc_upsert(spark, sf001)
    assert {r.id: r.temp for r in latest.collect()} == want


class FakeHashClient:
    """A made-up key-value client appending HSET calls to a file."""

    def __init__(self, folder):
        self.path = os.path.join(folder, f"part-{uuid.uuid4().hex}.jsonl")

    def hset(self, key, mapping):
        with open(self.path, "a") as f:
            f.write(json.dumps({"key": key, "mapping": mapping}) + "\n")


def test_hash_sink_final_state(spark, sf001, tmp_path):
    folder = str(tmp_path)
    entries = sensor_sinks.sensor_kv_hash_sink(spark, sf001)
    stores.hash_set(entries, lambda: FakeHashClient(folder), batch_size=3)
    state = {}
    for name in os.listdir(folder):
        for line in open(os.path.join(folder, name)):
            call = json.loads(line)
            for k, v in call["mapping"].items():
                state[(call["key"], k)] = v
    assert state == {(r.hash_key, r.field): r.value for r in entries.collect()}


class FakeBulkClient:
    """A made-up document client appending bulk actions to a file."""

    def __init__(self, folder):
        self.path = os.path.join(folder, f"part-{uuid.uuid4().hex}.jsonl")

    def bulk(self, actions):
        with open(self.path, "a") as f:
            for a in actions:
                f.write(json.dumps(a) + "\n")


def test_document_index_appends_every_reading(spark, sf001, tmp_path):
    folder = str(tmp_path)
    docs = sensor_sinks.sensor_document_index(spark, sf001, lambda: FakeBulkClient(folder))
    sent = [json.loads(line) for n in os.listdir(folder) for line in open(os.path.join(folder, n))]
    assert len(sent) == docs.count()
    assert all(a["_index"] == "sensor" and a["_id"] is None for a in sent)
    assert Counter(tuple(a["_source"].items()) for a in sent) == \
        Counter((("id", r.id), ("temperature", r.temperature), ("ts", r.ts)) for r in docs.collect())


# The fakes run inside Spark tasks; ship this module's classes by value.
cloudpickle.register_pickle_by_value(__import__(__name__))
