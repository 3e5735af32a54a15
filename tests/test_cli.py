"""End-to-end CLI tests, from Parquet ingestion to search output."""

import glob
import json
import shutil

import pytest
from pyspark.sql import functions as F

from hoursift import Index
from hoursift.cli import main
from tests.building import at, label, record, records
from tests.comparing import collect_sorted_column


def test_index_search_and_maintenance_commands(spark, tmp_path, capsys):
    source_path, index_path, output_path = (
        str(tmp_path / name) for name in ("source", "index", "hits")
    )
    rows = [
        record(1, "Coconut oil"),
        record(2, "oil, coconut"),
        record(3, "palm oil", 2),
    ]
    records(spark, rows).write.parquet(source_path)

    def run(command, options=""):
        main([command, index_path, *options.split()])
        return capsys.readouterr().out.splitlines()

    def search_ids(options):
        return sorted(json.loads(line)["id"] for line in run("search", options))

    source_options = f"--source {source_path} --start {label(1)}"
    assert run("hourly", f"{source_options} --clock {at(3)} --text text") == [
        "hours indexed: 2"
    ]
    assert search_ids("--phrase coconut oil") == [1]
    assert (
        search_ids("--all oil --none coconut")
        == search_ids(f"--start {label(2)}")
        == [3]
    )

    run("window", f"{source_options} --end {at(2)}")
    assert search_ids("--any coconut mango") == [1, 1, 2, 2]
    assert run("compact") == ["hours compacted: 1"]
    run("window", f"{source_options} --end {at(2)} --replace")
    assert [json.loads(line)["docs"] for line in run("stats")] == [2, 1]
    assert run("retired") == run("retired", "--details") == []
    assert run("postings") == ["hours refreshed: 2"]
    run("search", f"--output {output_path}")
    assert collect_sorted_column(spark.read.parquet(output_path), "id") == [1, 2, 3]

    # A copied index counts as another run's output, so its folders are listed but not deleted.
    index_path = str(shutil.copytree(index_path, tmp_path / "copy"))
    (expired,) = map(json.loads, run("expire", f"--keep-hours 1 --clock {at(3)}"))
    assert expired["docs"] == 2 and run("retired") == expired["pending_folders"] != []
    main(["search-folders", *glob.glob(f"{index_path}/docs/date=*"), "--all", "oil"])
    assert json.loads(capsys.readouterr().out)["id"] == 3


def test_late_command_backfills_using_index_log(spark, tmp_path):
    source_path = str(tmp_path / "source")
    index_path = str(tmp_path / "index")

    def append_to_source(key, received):
        batch_df = records(spark, [record(key, "a")]).withColumn(
            "received_ms", F.lit(at(received))
        )
        batch_df.write.mode("append").parquet(source_path)

    append_to_source(1, received=1.5)
    append_to_source(2, received=2.1)
    main(
        f"hourly {index_path} --source {source_path} --start {at(1)} --clock {at(2)} --text text".split()
    )
    append_to_source(3, received=5)
    main(["late", index_path, "--source", source_path])
    assert collect_sorted_column(Index(spark, index_path).read().rows, "id") == [
        1,
        2,
        3,
    ]


@pytest.mark.parametrize("bounds", ["--start 0", "--start 0 --end soon"])
def test_rejects_invalid_bounds_before_writing(tmp_path, bounds):
    with pytest.raises(SystemExit):
        main(
            [
                "window",
                str(tmp_path),
                "--source",
                "unused",
                "--text",
                "text",
                *bounds.split(),
            ]
        )
    assert not list(tmp_path.iterdir())
