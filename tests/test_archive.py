"""Events from arriving files, archived once each. All events are made up."""

import shutil

from comparing import rows_of

from eventide.sources.files import csv_table
from eventide.sources.tables import SCHEMAS
from eventide.streaming.archive import DailyArchive, archive_job
from eventide.streaming.runner import run_available

DAY = 86_400
BEHAVIOR = SCHEMAS["user_behavior"]


def test_each_event_is_archived_once(spark, tmp_path):
    incoming, state = tmp_path / "in", f"{tmp_path}/state"
    incoming.mkdir()
    archive = DailyArchive(f"{tmp_path}/archive", BEHAVIOR)

    def run():
        run_available(archive_job(csv_table(spark, str(incoming), BEHAVIOR, stream=True), archive), state)

    (incoming / "1.csv").write_text(f'1,10,,pv,5,100\n1,10,,pv,5,100\n2,11,3,"a ""b"",\nc",{DAY},101\n')
    run()
    # A second name for the first file, and a copy long after its event.
    shutil.copy(incoming / "1.csv", incoming / "2.csv")
    (incoming / "3.csv").write_text(f'3,12,4,"",{9 * DAY},102\n1,10,,pv,5,100\n4,12,4, x ,6,103\n')
    run()
    run()
    got = archive.read(spark).selectExpr("user_id", "category_id", "behavior", "seq", "unix_date(day)")
    want = {(1, None, "pv", 100, 0): 1, (2, 3, 'a "b",\nc', 101, 1): 1, (3, 4, "", 102, 9): 1, (4, 4, " x ", 103, 0): 1}
    assert rows_of(got) == want
    assert (tmp_path / "archive" / "day=1970-01-10").exists()

    # A batch that runs again after a restart replaces its own rows.
    archive.add(csv_table(spark, str(incoming / "3.csv"), BEHAVIOR), 1)
    assert rows_of(archive.read(spark).select("seq")) == {(n,): 1 for n in (100, 101, 102, 103)}
