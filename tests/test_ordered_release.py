"""Rows that wait for the watermark. States are kept in plain dictionaries, made up for the test."""

from types import SimpleNamespace

import pandas as pd

from eventide.streaming.processors import FailedLoginPairs


class Value:
    def __init__(self):
        self.held = None

    def get(self):
        return self.held

    def update(self, value):
        self.held = value

    def clear(self):
        self.held = None


class Entries:
    def __init__(self):
        self.held, self.touched = {}, []

    def keys(self):
        return iter(list(self.held))

    def getValue(self, key):
        self.touched.append(key[0])
        return self.held.get(key)

    def updateValue(self, key, value):
        self.touched.append(key[0])
        self.held[key] = value

    def removeKey(self, key):
        del self.held[key]


def test_a_timer_leaves_later_minutes_alone():
    timers, entries = set(), Entries()
    pairs = FailedLoginPairs()
    pairs.init(SimpleNamespace(getMapState=lambda *_: entries, getValueState=lambda *_: Value(),
                               registerTimer=timers.add, deleteTimer=timers.discard))
    rows = pd.DataFrame({"ts": [601, 600, 725, 780, 781, 900], "seq": range(6)})
    list(pairs.handleInputRows((7,), iter([rows]), None))
    assert timers == {600_000} and set(entries.held) == {(10,), (12,), (13,), (15,)}

    entries.touched.clear()
    found = pairs.handleExpiredTimer((7,), SimpleNamespace(getCurrentWatermarkInMs=lambda: 780_000), None)
    assert [tuple(r) for r in pd.concat(found).to_numpy()] == [(7, 600, 601, 1, 0)]
    assert set(entries.touched) == {10, 12, 13} and set(entries.held) == {(13,), (15,)}
    assert 781_000 in timers

    list(pairs.handleExpiredTimer((7,), SimpleNamespace(getCurrentWatermarkInMs=lambda: 1_000_000), None))
    assert not entries.held
