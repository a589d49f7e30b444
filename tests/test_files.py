"""Text and CSV files read as tables and as streams."""

from eventide.sources.files import csv_table, text_lines
from eventide.streaming.runner import run_available


def test_text_lines_of_a_growing_folder(spark, tmp_path):
    folder, out = f"{tmp_path}/in", f"{tmp_path}/out"
    for line in ("first  line", "", "last"):
        spark.createDataFrame([(line,)], "line STRING").write.mode("append").text(folder)
        job = text_lines(spark, folder, stream=True).writeStream.format("parquet").option("path", out)
        run_available(job, f"{tmp_path}/state")
    assert sorted(r.line for r in spark.read.parquet(out).collect()) == ["", "first  line", "last"]
    assert text_lines(spark, folder).count() == 3


def test_csv_table_keeps_odd_text(spark, tmp_path):
    """Rows are made up: empty, missing, quoted and broken text."""
    (tmp_path / "a.csv").write_text('1,"a ""b"", c"\n2,""\n3,\n4,"two\nlines"\n5, x \n')
    csv_table(spark, str(tmp_path), "n INT, word STRING", name="words_from_csv")
    rows = spark.sql("SELECT * FROM words_from_csv ORDER BY n").collect()
    assert [r.word for r in rows] == ['a "b", c', "", None, "two\nlines", " x "]
