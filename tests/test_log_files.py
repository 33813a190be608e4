"""Reading raw sink files with exact line numbers."""

from __future__ import annotations

import os

from parley.sources.log_files import read_sink_files


def test_sink_files_round_trip(spark, scratch, data_dir):
    # Files with colons in their names need the raw local file system; tiny
    # splits make every file span several splits.
    settings = {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
        "spark.sql.files.maxPartitionBytes": "4096",
        "spark.sql.files.openCostInBytes": "1024",
    }
    for k, v in settings.items():
        spark.conf.set(k, v)
    lines = spark.read.parquet(f"{data_dir}/sf0.001/log_lines.parquet").toPandas()
    expected = {}
    for sf, group in lines.groupby("source_file"):
        target = os.path.join(scratch, sf)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        ordered = group.sort_values("line_no")
        with open(target, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(ordered["value"]) + "\n")
        for ln, v in zip(ordered["line_no"], ordered["value"]):
            expected[(sf, int(ln))] = v
    try:
        got = {(r.source_file, r.line_no): r.value for r in read_sink_files(spark, scratch).collect()}
    finally:
        for k in settings:
            spark.conf.unset(k)
    in_layout = {k: v for k, v in expected.items() if k[0].endswith(".json") and "/_tmp/" not in k[0]}
    assert got == in_layout
