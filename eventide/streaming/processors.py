"""Stateful processors for ``transformWithStateInPandas``.

Spark does not order a key's rows inside or across micro-batches, so the
order-dependent jobs share one pattern: rows wait in a map of each key, one
entry for each minute, and when the watermark passes them (an event-time
timer fires) the rows at or before the watermark are released in ``(ts,
seq)`` order and folded through the job's transition. Entries of later
minutes are left as they are. A row that arrives after the watermark passed
it is dropped by Spark as late. State lives in the checkpoint (RocksDB), so a
stopped job resumes exactly where it was.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql.streaming.stateful_processor import (ExpiredTimerInfo, StatefulProcessor,
                                                      StatefulProcessorHandle, TimerValues)

# Seconds of event time in one entry of a key's buffer.
BUCKET_S = 60


def _plain_rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    """Rows as tuples of plain Python values, with None for nulls."""
    picked = pdf[columns].astype(object)
    return list(picked.where(picked.notna(), None).itertuples(index=False, name=None))


class OrderedRelease(StatefulProcessor):
    """Buffer rows per key; release them in (ts, seq) order once the
    watermark has passed them. Subclasses implement ``start`` (initial
    fold state), ``step`` (one released row) and optionally ``on_watermark``
    (after a release, e.g. to fire due deadlines); ``step`` and
    ``on_watermark`` add output tuples to ``out``. A row is ``(ts, seq,
    *payload)``, with ``ts`` in epoch seconds."""

    payload = ""
    fold_schema = "x LONG"
    output_columns: list[str] = []

    def init(self, handle: StatefulProcessorHandle) -> None:
        fields = ["ts LONG", "seq LONG"] + [f.strip() for f in self.payload.split(",") if f]
        self.columns = [f.split()[0] for f in fields]
        self.handle = handle
        row = ", ".join(field.replace(" ", ": ", 1) for field in fields)
        self.buffer = handle.getMapState("buffer", "minute LONG", f"rows ARRAY<STRUCT<{row}>>")
        self.fold = handle.getValueState("fold", self.fold_schema)
        self.timer = handle.getValueState("timer", "at LONG")

    # -- transitions supplied by subclasses --------------------------------
    def start(self) -> tuple:
        raise NotImplementedError

    def step(self, key, state: tuple, row: tuple, out: list) -> tuple:
        raise NotImplementedError

    def on_watermark(self, key, state: tuple, watermark_s: int, out: list) -> tuple:
        return state

    def next_wakeup(self, state: tuple) -> int | None:
        """Extra event time (s) at which the key needs a callback."""
        return None

    def is_over(self, state: tuple, watermark_s: int) -> bool:
        """Whether no later row can depend on ``state``, so that it can go."""
        return False

    # -- plumbing ------------------------------------------------------------
    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues: TimerValues
                        ) -> Iterator[pd.DataFrame]:
        fresh = sorted((row for pdf in rows for row in _plain_rows(pdf, self.columns)), key=lambda row: row[0])
        for minute, added in groupby(fresh, lambda row: row[0] // BUCKET_S):
            waiting = self.buffer.getValue((minute,)) or ([],)
            self.buffer.updateValue((minute,), ([*map(tuple, waiting[0]), *added],))
        armed = self.timer.get()
        if fresh and (armed is None or fresh[0][0] < armed[0]):
            if armed is not None:
                self.handle.deleteTimer(armed[0] * 1000)
            self._arm(fresh[0][0])
        return iter([])

    def _arm(self, at_s: int) -> None:
        self.handle.registerTimer(at_s * 1000)
        self.timer.update((at_s,))

    def handleExpiredTimer(self, key, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
                           ) -> Iterator[pd.DataFrame]:
        self.timer.clear()
        wm_s = timerValues.getCurrentWatermarkInMs() // 1000
        minutes = sorted(minute for (minute,) in self.buffer.keys())
        due, keep = [], []
        for minute in minutes:
            if minute * BUCKET_S > wm_s:
                # The minute's first second is a safe time to look again.
                keep.append(minute * BUCKET_S)
                break
            waiting = sorted(map(tuple, self.buffer.getValue((minute,))[0]), key=lambda r: (r[0], r[1]))
            left = [r for r in waiting if r[0] > wm_s]
            due += waiting[:len(waiting) - len(left)]
            if left:
                self.buffer.updateValue((minute,), (left,))
                keep.append(left[0][0])
            else:
                self.buffer.removeKey((minute,))
        state = self.fold.get()
        if state is None:
            state = self.start()
        out: list = []
        for r in due:
            state = self.step(key, state, r, out)
        state = self.on_watermark(key, state, wm_s, out)
        wake = keep[:1]
        if self.is_over(state, wm_s):
            self.fold.clear()
        else:
            self.fold.update(state)
            extra = self.next_wakeup(state)
            wake += [] if extra is None else [extra]
        if wake:
            self._arm(min(wake))
        if out:
            yield pd.DataFrame(out, columns=self.output_columns)

    def close(self) -> None:
        pass


class FailedLoginPairs(OrderedRelease):
    """Failures taken in disjoint pairs; a pair within ``within_s`` alerts."""

    fold_schema = "has_first BOOLEAN, first_ts LONG, first_seq LONG"
    output_columns = ["user_id", "first_ts", "second_ts", "first_seq", "second_seq"]

    def __init__(self, within_s: int = 2):
        self.within_s = within_s

    def start(self):
        return (False, None, None)

    def step(self, key, state, row, out):
        has_first, f_ts, f_seq = state
        if not has_first:
            return (True, row[0], row[1])
        if row[0] - f_ts <= self.within_s:
            out.append((key[0], f_ts, row[0], f_seq, row[1]))
        return (False, None, None)


class FailureRuns(OrderedRelease):
    """Every run of two or three successive failures that spans less than
    ``within_s`` seconds; the state holds the last two failures."""

    fold_schema = "ts1 LONG, seq1 LONG, ts2 LONG, seq2 LONG"
    output_columns = ["user_id", "first_seq", "length", "first_ts_s", "last_ts_s", "seqs"]

    def __init__(self, within_s: int = 3):
        self.within_s = within_s

    def start(self):
        return (None, None, None, None)

    def step(self, key, state, row, out):
        ts1, seq1, ts2, seq2 = state
        ts, seq = row[0], row[1]
        if ts1 is not None and ts - ts1 < self.within_s:
            out.append((key[0], seq1, 2, ts1, ts, [seq1, seq]))
        if ts2 is not None and ts - ts2 < self.within_s:
            out.append((key[0], seq2, 3, ts2, ts, [seq2, seq1, seq]))
        return (ts, seq, ts1, seq1)

    def is_over(self, state, watermark_s):
        return state[0] is None or watermark_s - state[0] >= self.within_s


class LastRows(OrderedRelease):
    """Count and mean temperature over each row and the ``rows`` before it."""

    payload = "temperature DOUBLE"
    fold_schema = "recent ARRAY<DOUBLE>"
    output_columns = ["id", "seq", "ts_s", "cnt", "avg_temperature"]

    def __init__(self, rows: int = 2):
        self.rows = rows

    def start(self):
        return ([],)

    def step(self, key, state, row, out):
        frame = [row[2], *state[0]]
        known = [v for v in frame if v is not None]
        out.append((key[0], row[1], row[0], len(frame), sum(known) / len(known) if known else None))
        return (frame[:self.rows],)


class RisingTimer(OrderedRelease):
    """A rise arms a timer ``interval_s`` ahead unless armed; a fall
    cancels; an equal reading does nothing; the first never arms. Rows at
    or before a deadline are handled before it fires."""

    payload = "temperature DOUBLE"
    fold_schema = "has_prev BOOLEAN, prev DOUBLE, armed BOOLEAN, armed_ts LONG, armed_seq LONG"
    output_columns = ["id", "armed_seq", "armed_ts_s"]

    def __init__(self, interval_s: int = 10):
        self.interval_s = interval_s

    def start(self):
        return (False, None, False, None, None)

    def _fire_due(self, key, state, before_s, out, inclusive):
        has_prev, prev, armed, a_ts, a_seq = state
        if armed:
            deadline = a_ts + self.interval_s
            if deadline < before_s or (inclusive and deadline <= before_s):
                out.append((key[0], a_seq, a_ts))
                return (has_prev, prev, False, None, None)
        return state

    def step(self, key, state, row, out):
        state = self._fire_due(key, state, row[0], out, inclusive=False)
        has_prev, prev, armed, a_ts, a_seq = state
        v = row[2]
        if has_prev:
            if v > prev and not armed:
                armed, a_ts, a_seq = True, row[0], row[1]
            elif v < prev:
                armed, a_ts, a_seq = False, None, None
        return (True, v, armed, a_ts, a_seq)

    def on_watermark(self, key, state, watermark_s, out):
        return self._fire_due(key, state, watermark_s, out, inclusive=True)

    def next_wakeup(self, state):
        return state[3] + self.interval_s if state[2] else None
