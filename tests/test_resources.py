"""Resources that tasks open, and pseudonyms made with one."""

import hashlib
import hmac
import os
import uuid
from collections import Counter

import pytest
from pyspark import cloudpickle

from eventide.operators.resources import map_with_resource
from eventide.plans import weblog


class Noted:
    """Notes in a folder when it is opened and closed; made up for the test."""

    def __init__(self, folder):
        self.folder = folder

    def note(self, what):
        open(os.path.join(self.folder, f"{what}-{uuid.uuid4().hex}"), "w").close()

    def __enter__(self):
        self.note("open")
        return self

    def __exit__(self, kind, error, trace):
        self.note("failed" if kind else "closed")


def halved(opened, rows):
    if (rows["id"] == 13).any():
        raise ValueError("unlucky")
    return rows // 2


def noted(folder):
    return Counter(name.split("-")[0] for name in os.listdir(folder))


def test_each_task_opens_and_closes(spark, tmp_path):
    rows = spark.range(0, 10, 1, 3).where("id < 5")
    folder = str(tmp_path)
    assert sorted(r.id for r in map_with_resource(rows, lambda: Noted(folder), halved, "id LONG").collect()) == [0, 0, 1, 1, 2]
    assert noted(folder) == {"open": 3, "closed": 3}


def test_resource_is_closed_after_an_error(spark, tmp_path):
    folder = str(tmp_path)
    with pytest.raises(Exception, match="unlucky"):
        map_with_resource(spark.range(13, 14, 1, 1), lambda: Noted(folder), halved, "id LONG").collect()
    assert noted(folder) == {"open": 1, "failed": 1}


def test_pseudonyms(spark, sf001):
    def pseudonym(text):
        return text if text in ("-", "") else hmac.new(b"example-key", text.encode(), hashlib.sha256).hexdigest()

    assert pseudonym("10.0.0.1").startswith("f8788b3246a6")
    want = {r.seq: (pseudonym(r.ip), pseudonym(r.user_id), r.ts, r.method, r.url) for r in weblog.parse_access_log(spark, sf001).collect()}
    assert {r.seq: tuple(r)[1:] for r in weblog.access_log_pseudonyms(spark, sf001).collect()} == want


# Tasks need this module's classes; ship them by value.
cloudpickle.register_pickle_by_value(__import__(__name__))
