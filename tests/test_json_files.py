"""The five reports from JSON Lines files on disk (files made up for the test)."""

from decimal import Decimal as D

import pytest
from pyspark.errors import AnalysisException

from tallyguard.plans.deliveries import five_reports_from_files
from tallyguard.sources.json_files import read_files

CLIENTS = ['{"id":1,"name":"Ana"}\n{"id":2,"name":"Bo"}\n', '{"id":3,"name":null}']
ORDERS = [
    '{"id":10,"client_id":1,"value":70.25}\r\n{"id":11,"client_id":2,"value":"1,5"}\r\n\r\nnot json\r\n',
    '[{"id":12,"client_id":2,"value":5},{"id":13,"client_id":9,"value":5}]\n{"id":10,\n"client_id":1}\n',
    '{"id":11,"client_id":2,"value":15}',
]


def _write(folder, texts):
    for i, text in enumerate(texts):
        place = folder / f"day={i}" / "deep"
        place.mkdir(parents=True)
        (place / f"part {i}.jsonl").write_bytes(text.encode())
    return str(folder)


def test_reports_of_files_below_two_paths(spark, tmp_path):
    clients, orders = _write(tmp_path / "clients", CLIENTS), _write(tmp_path / "orders", ORDERS)
    out = str(tmp_path / "out")
    got = {r.report: (r.row_count, r.value_sum) for r in five_reports_from_files(spark, clients, orders, out).collect()}
    # Accepted: 10 (70.25) and 12 (5.00).  Rejected: 11 twice, 13 an orphan, and the lines that are not JSON.
    assert got == {
        "quality_report": (3, None),
        "client_totals": (3, D("75.25")),
        "total_statistics_exact": (1, None),
        "clients_above_mean": (1, D("70.25")),
        "clients_in_percentile_band": (3, D("75.25")),
    }
    report = {r.id: r.reasons for r in spark.read.parquet(f"{out}/quality_report").collect()}
    assert report == {
        11: "repeated_pair", 13: "orphan_client", None: "null_client; null_id; null_value",
    }


def test_lines_keep_their_file_and_number(spark, tmp_path):
    folder = _write(tmp_path / "orders", [*ORDERS, "", "\n", "a\n\n"])
    numbered = [tuple(r) for r in read_files(spark, folder, numbered=True).select("file_name", "line_no", "line").collect()]
    want = []
    for i, text in enumerate([*ORDERS, "", "\n", "a\n\n"]):
        lines = text.replace("\r\n", "\n").removesuffix("\n").split("\n") if text else []
        want += [(f"part%20{i}.jsonl", n, line) for n, line in enumerate(lines, 1)]
    assert sorted((name.rsplit("/", 1)[1], n, line) for name, n, line in numbered) == want
    plain = sorted(r.line for r in read_files(spark, folder).collect())
    assert plain == sorted(line for _, _, line in want)


def test_a_missing_path_fails_the_run(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        five_reports_from_files(spark, _write(tmp_path / "c", CLIENTS), str(tmp_path / "none"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
