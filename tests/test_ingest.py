"""Tests for windowed and hourly ingestion, backfills, late records and line parsing."""

import pytest

from hoursift import Index, MatchAll
from hoursift.operators import ingest
from hoursift.operators.late import catch_up, find_late_records
from hoursift.sources.hourly import window_reader
from hoursift.sources.lines import parse_csv, parse_json, read_lines
from tests.building import FIELDS, RECORD_SCHEMA, at, label, record, records, table
from tests.comparing import bag, collect_sorted_column

RUN_SCHEMA = "calc_start long, calc_end long, started_ms long, status string"
DATE = label(1)

# All of these lines, including the malformed ones, are synthetic test data.
CSV_LINES = {
    f"plain é,5,{DATE}": ("plain é", 5, DATE),
    f'"a, ""b""\n",-5,{DATE}': ('a, "b"\n', -5, DATE),
    f',"7","{DATE}"': ("", 7, DATE),
    f" \\ ,0,{DATE}": (" \\ ", 0, DATE),
    '"' + 'a""' * 50_000 + f'",1,{DATE}': ('a"' * 50_000, 1, DATE),
    "text,timestamp,date": "header",
    None: "malformed",
    "": "malformed",
    "a,5": "malformed",
    f"a,5,{DATE},": "malformed",
    f'a"b,5,{DATE}': "malformed",
    f'"a" b,5,{DATE}': "malformed",
    f'"a,5,{DATE}': "malformed",
    f"a, 5,{DATE}": "bad_timestamp",
    f"a,+5,{DATE}": "bad_timestamp",
    f"a,{'1' * 19},?": "bad_timestamp",
    "a,5,": "bad_date",
    f"a,5, {DATE}": "bad_date",
}
COMMON_JSON_FIELDS = f'"timestamp":5,"date":"{DATE}"'
JSON_LINES = {
    f'{{"text":"a\\n\\u00e9\\ud83c\\udf0a",{COMMON_JSON_FIELDS}}}': ("a\né🌊", 5, DATE),
    f' {{"more":{{"text":[1]}},{COMMON_JSON_FIELDS}}} ': (None, 5, DATE),
    f'{{"text":null,"date":"{DATE}","timestamp":-9223372036854775808}}': (
        None,
        -(2**63),
        DATE,
    ),
    None: "malformed",
    " ": "malformed",
    "null": "malformed",
    f"[{{{COMMON_JSON_FIELDS}}}]": "malformed",
    f"{{{COMMON_JSON_FIELDS}": "malformed",
    f"{{{COMMON_JSON_FIELDS},}}": "malformed",
    f"{{{COMMON_JSON_FIELDS}}} x": "malformed",
    f"{{{COMMON_JSON_FIELDS}}}]": "malformed",
    f"{{{COMMON_JSON_FIELDS}}},{{{COMMON_JSON_FIELDS}}}": "malformed",
    f"{{'text':'a',{COMMON_JSON_FIELDS}}}": "malformed",
    f'{{"text":"a","text":"a",{COMMON_JSON_FIELDS}}}': "malformed",
    f'{{"more":{{"x":1,"x":2}},{COMMON_JSON_FIELDS}}}': "malformed",
    f'{{"Timestamp":5,"date":"{DATE}"}}': "bad_timestamp",
    f'{{"timestamp":"5","date":"{DATE}"}}': "bad_timestamp",
    f'{{"timestamp":5.0,"date":"{DATE}"}}': "bad_timestamp",
    f'{{"timestamp":5e3,"date":"{DATE}"}}': "bad_timestamp",
    f'{{"timestamp":9223372036854775808,"date":"{DATE}"}}': "bad_timestamp",
    '{"timestamp":5}': "bad_date",
    f'{{"timestamp":5,"date":["{DATE}"]}}': "bad_date",
    f'{{"text":7,{COMMON_JSON_FIELDS}}}': "bad_text",
}


@pytest.fixture
def index(spark, tmp_path):
    return Index(spark, str(tmp_path / "index"), FIELDS)


def ids(index):
    return collect_sorted_column(index.search(MatchAll()), "id")


def test_index_window_appends_to_supplied_date_partitions(spark, index):
    rows = [record(1, "a", 1), (2, "b", at(1.9), label(8)), record(3, "c", 2)]
    reader = window_reader(records(spark, rows))
    assert ingest.index_window(index, reader, start=at(1), end=at(2)) == [
        label(1),
        label(8),
    ]
    ingest.index_window(index, reader, start=at(1), end=at(3))
    assert ids(index) == [1, 1, 2, 2, 3]


@pytest.mark.parametrize(("start", "end"), [(None, 5), (0, "soon"), (5, 0)])
def test_invalid_bounds_are_rejected_before_writing(spark, index, tmp_path, start, end):
    with pytest.raises(ValueError):
        ingest.index_window(
            index, window_reader(records(spark, [])), start=start, end=end
        )
    assert not list(tmp_path.iterdir())


def test_closed_hours_are_indexed_exactly_once_after_failure(spark, index, monkeypatch):
    reader = window_reader(
        records(spark, [record(hour, "a", hour) for hour in (-1, 0, 2, 3, 4)])
    )

    def run_ingest(current_hour):
        reopened = Index(spark, index.store.path, FIELDS)
        return ingest.index_closed_hours(
            reopened, reader, start=at(0), clock=at(current_hour)
        )

    def simulate_failure(*_):
        raise OSError("stopped between writing the records and recording their hours")

    assert run_ingest(0.5) == 0 and ingest.read_completed_windows(index).isEmpty()
    assert run_ingest(2.5) == 2 and ids(index) == [0]
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(ingest, "_as_windows", simulate_failure)
        run_ingest(4)
    assert (run_ingest(4), run_ingest(4.9)) == (2, 0) and ids(index) == [0, 2, 3]
    expected = [(0, 1, 1), (1, 1, 0), (2, 2, 1), (3, 2, 1)]
    assert bag(ingest.read_completed_windows(index)) == bag(
        (at(hour), at(hour + 1), *rest) for hour, *rest in expected
    )


def test_backfill_skips_hours_fully_covered_by_a_single_successful_run(spark, index):
    reader = window_reader(
        records(spark, [record(hour, "a", hour) for hour in range(14)])
    )
    run_log = [
        (-(2**63), at(1), 0, "succeeded"),
        (at(1), at(2), 0, "failed"),
        (at(2), at(4.5), 0, "succeeded"),
        (at(4.5), at(6), 0, "succeeded"),
        *[(at(hour), at(hour + 1), 0, "succeeded") for hour in (7, 9, 9, 11)],
        (at(13), 2**63 - 1, 0, "succeeded"),
    ]
    runs_df = table(spark, RUN_SCHEMA, run_log)
    for expected in (6, 0):
        hours_indexed = ingest.index_closed_hours(
            index, reader, start=at(0), clock=at(20), runs=runs_df
        )
        assert hours_indexed == expected and ids(index) == [1, 4, 6, 8, 10, 12]


def test_late_record_catch_up_is_idempotent(spark, index, list_size):
    run_log = [
        (at(1), at(2), 100, "succeeded"),
        (at(1.5), at(3), 200, "succeeded"),
        (at(1), at(2), 900, "failed"),
        (-(2**63), at(1.2), 150, "succeeded"),
        (at(9), at(8), 1, "succeeded"),
    ]
    arrivals = [
        (1, 1, 150),
        (2, 1, 151),
        (2, 1, 151),
        (3, 1.2, 101),
        (4, 1.7, 150),
        (5, 2, 201),
    ]
    arrivals += [(6, 3, 999), (7, -10_000, 999)]
    rows = [
        (*record(doc_id, None, hour), received_ms)
        for doc_id, hour, received_ms in arrivals
    ]
    posts_df = table(spark, f"{RECORD_SCHEMA}, received_ms long", rows)
    runs_df = table(spark, RUN_SCHEMA, run_log)
    late_df = find_late_records(posts_df, runs_df).select("id", "last_run_ms")
    assert bag(late_df) == bag([(2, 150), (2, 150), (3, 100), (5, 200), (7, 150)])

    index.append(posts_df.where("id IN (1, 3)"))
    catch_up(index, posts_df, runs_df)
    assert catch_up(index, posts_df, runs_df) == [] and ids(index) == [1, 2, 2, 3, 5, 7]


@pytest.mark.parametrize(
    ("parse", "lines"), [(parse_csv, CSV_LINES), (parse_json, JSON_LINES)]
)
def test_lines_are_parsed_or_rejected_with_reason(spark, parse, lines):
    parsed = parse(table(spark, "line string", zip(lines)).repartition(2)).collect()
    assert {
        row.line: row.reason or (row.text, row.timestamp, row.date) for row in parsed
    } == lines


def test_file_ingestion_indexes_valid_lines_and_quarantines_invalid_lines(
    spark, index, tmp_path
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "a.csv").write_text(
        f'text,timestamp,date\n"cut,1\nok,2,{DATE}\r\nok,2,{DATE}\n'
    )
    (landing_dir / "b.txt").write_text(f"other,3,{DATE}\n")
    ingest.index_lines(
        index, parse_csv(read_lines(spark.read, str(landing_dir), ".csv"))
    )
    assert bag(index.search(MatchAll())) == bag([("a.csv", "ok", 2, DATE)] * 2)
    rejected = [
        ("a.csv", "text,timestamp,date", "header"),
        ("a.csv", '"cut,1', "malformed"),
    ]
    assert bag(ingest.rejected_lines(index)) == bag(rejected)
