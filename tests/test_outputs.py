"""Every row lands in the output where it belongs, and is read back from there."""

from eventide.plans import ads, sensors, weblog
from eventide.sources.tables import read_table


def test_quarantine_and_records_hold_every_line_once(spark, sf001, tmp_path):
    for job, table in ((weblog.parse_access_log, "access_log"), (sensors.parse_sensor_lines, "sensor_lines")):
        out = f"{tmp_path}/{table}"
        good = {r.seq for r in job(spark, sf001, output_dir=out).select("seq").collect()}
        bad = spark.read.parquet(f"{out}/outcome=quarantine").select("seq", "line", "reason").collect()
        lines = {r.seq: r.line for r in read_table(spark, sf001, table).collect()}
        assert good and bad and not good & {r.seq for r in bad}
        assert good | {r.seq for r in bad} == set(lines)
        assert all(r.reason and r.line == lines[r.seq] for r in bad)


def test_branches_are_written_apart(spark, sf001, tmp_path):
    sensors.sensor_side_output(spark, sf001, output_dir=f"{tmp_path}/out")
    known = sensors.known_readings(spark, sf001)
    for branch, rule in (("high", "temperature > 30"), ("low", "temperature <= 30")):
        written = spark.read.parquet(f"{tmp_path}/out/branch={branch}")
        assert written.count() == written.where(rule).count() == known.where(rule).count() > 0


def test_passed_clicks_and_alerts_are_written_apart(spark, sf001, tmp_path):
    alerts = ads.click_blacklist_alerts(spark, sf001, output_dir=f"{tmp_path}/out")
    assert alerts.count() == spark.read.parquet(f"{tmp_path}/out/output=alert").count() > 0
    assert spark.read.parquet(f"{tmp_path}/out/output=passed").count() == ads.capped_clicks(spark, sf001).count()


def test_too_late_rows_have_their_own_output(spark, sf001, tmp_path):
    late = sensors.sensor_too_late_rows(spark, sf001, output_dir=f"{tmp_path}/out")
    assert late.count() == spark.read.parquet(f"{tmp_path}/out").count() > 0
