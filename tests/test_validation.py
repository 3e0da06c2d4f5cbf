"""Validation reasons, deduplication, labels and the ingest balance."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from flightlake.operators.dedup import VALUE_COLUMNS, curated_flights, survivor_groups
from flightlake.operators.validate import REASON, accepted_lines, line_values, tag_lines
from flightlake.plans import ingest
from flightlake.plans.ingest import BalanceError, run_ingest, with_delivery_columns
from flightlake.sources.lake import NULL_MARK, read_csv
from flightlake.sources.logs import etl_runs_log

FIELDS = ["flight_date", "carrier", "origin", "destination", "crs_dep_time", "arr_delay", "cancelled", "diverted", "remarks"]
#: A good line; every other line of these tests is made up by changing some of its fields.
GOOD = {"flight_date": "2025-09-14", "carrier": "QX", "origin": "GEG", "destination": "BOI", "crs_dep_time": "615", "arr_delay": "3",
        "cancelled": "0", "diverted": "0", "remarks": None}


def lines(spark, *changes: dict, fields=FIELDS):
    rows = [tuple((GOOD | c)[f] for f in fields) for c in changes]
    return with_delivery_columns(spark.createDataFrame(rows, ", ".join(f"{f} string" for f in fields)))


@pytest.mark.parametrize(
    ("change", "word"),
    [
        ({"flight_date": "2025-02-30"}, "flight_date"), ({"flight_date": None}, "flight_date"), ({"carrier": " \t"}, "carrier"),
        ({"origin": ""}, "origin"), ({"destination": None}, "destination"), ({"crs_dep_time": "2461"}, "scheduled_departure"),
        ({"crs_dep_time": "x", "arr_delay": "soon"}, "scheduled_departure"), ({"arr_delay": "1O"}, "arrival_delay_minutes"),
    ],
)
def test_first_failing_rule_is_named(spark, change, word):
    assert word in tag_lines(lines(spark, change)).first()[REASON]


def test_lenient_forms_pass(spark):
    changes = [{}, {"flight_date": " 9/14/2025"}, {"crs_dep_time": "06:15"}, {"crs_dep_time": "2400"}, {"arr_delay": "NaN"}, {"arr_delay": "-7.00"}]
    assert tag_lines(lines(spark, *changes)).filter(F.col(REASON).isNotNull()).count() == 0


def test_only_training_needs_the_delay_of_a_completed_flight(spark):
    raw = lines(spark, {"arr_delay": None}, {"arr_delay": "", "cancelled": "1"}, {"arr_delay": None, "diverted": "1.0"})
    assert [r[REASON] is None for r in tag_lines(raw).collect()] == [True] * 3
    assert [r[REASON] is None for r in tag_lines(raw, require_target=True).collect()] == [False, True, True]


def test_source_without_delays_has_no_labels(spark):
    raw = lines(spark, {}, {"origin": "PDX"}, fields=[f for f in FIELDS if f != "arr_delay"])
    flights = curated_flights(accepted_lines(tag_lines(raw), ["load_id", "loaded_at"]))
    assert [r.is_delayed for r in flights.collect()] == [None, None]


def test_each_run_has_its_own_quarantine_and_replaces_the_lake(spark, tmp_path):
    log = etl_runs_log(spark, str(tmp_path / "runs"))
    # Text that a careless writer would change, made up for the test.
    texts = ["", None, ' "quoted", twice ""', "back\\slash\\", "two\nlines", "a,b", "  spaces  "]
    first = run_ingest(spark, lines(spark, {}, *({"flight_date": "?", "remarks": t} for t in texts)), str(tmp_path / "lake"), run_log=log, build_features=False)
    second = run_ingest(spark, lines(spark, {"origin": "PDX"}, {"origin": "SEA"}, {"crs_dep_time": ""}), str(tmp_path / "lake"), run_log=log, build_features=False)
    assert {r.origin for r in spark.read.parquet(second.curated_path).collect()} == {"PDX", "SEA"}
    schema = ", ".join([*(f"{f} string" for f in FIELDS), "load_id long, loaded_at timestamp_ntz, quarantine_reason string"])
    from pyspark.sql.types import StructType

    kept = read_csv(spark, first.quarantine_path, StructType.fromDDL(schema), NULL_MARK)
    assert sorted(map(repr, (r.remarks for r in kept.collect()))) == sorted(map(repr, texts))
    assert read_csv(spark, second.quarantine_path, StructType.fromDDL(schema), NULL_MARK).count() == 1
    assert [(r.id, r.status, r.rows_read) for r in log.table().orderBy("id").collect()] == [(1, "completed", 8), (2, "completed", 3)]


def test_failed_check_leaves_the_lake_and_is_logged(spark, tmp_path, monkeypatch):
    log = etl_runs_log(spark, str(tmp_path / "runs"))
    done = run_ingest(spark, lines(spark, {}), str(tmp_path / "lake"), run_log=log, build_features=False)

    def unbalanced(counts):
        raise BalanceError("a line is missing " * 60)

    monkeypatch.setattr(ingest, "check_balance", unbalanced)
    with pytest.raises(BalanceError):
        run_ingest(spark, lines(spark, {"origin": "PDX"}), str(tmp_path / "lake"), run_log=log, build_features=False)
    assert [r.origin for r in spark.read.parquet(done.curated_path).collect()] == ["GEG"]
    failed = log.table().filter("status = 'failed'").first()
    assert failed.rows_read is None and len(failed.error_summary) <= 500


def test_parsers_are_compiled(spark):
    spark.conf.unset("spark.sql.codegen.hugeMethodLimit")
    tag_lines(lines(spark, {}))
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000


def test_survivors_carry_each_value_once(spark):
    groups = survivor_groups(line_values(tag_lines(lines(spark, {}, {"arr_delay": "1"})), ["load_id", "loaded_at"]))
    held = groups.schema["_s"].dataType.fieldNames()
    assert len(held) == 2 + 2 * len(VALUE_COLUMNS)
    assert groups.count() == 1
