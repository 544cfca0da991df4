"""Queries whose results are approximate or not fixed, checked by brute force."""

import math
from decimal import Decimal as D

import pytest

from tallyguard.plans import batch


def _sorted_totals(spark, folder):
    return sorted(r.total_value for r in batch.client_totals(spark, folder).collect())


def _positions(values, v):
    """1-based positions that value v occupies in the sorted list."""
    return [i + 1 for i, x in enumerate(values) if x == v]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sketch_statistics_within_allowed_rank_error(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    values = _sorted_totals(spark, folder)
    n = len(values)
    err = math.ceil(n / 10000)
    row = batch.total_statistics(spark, folder).first()
    exact_mean = (sum(values) / n).quantize(D("0.000001"), rounding="ROUND_HALF_UP")
    assert row.mean_value == exact_mean.quantize(D("0.01"), rounding="ROUND_HALF_UP")
    for name, p in (("median_value", D("0.5")), ("p10", D("0.1")), ("p90", D("0.9"))):
        target = max(1, math.ceil(p * n))
        got = row[name]
        assert got in values
        assert any(abs(pos - target) <= err for pos in _positions(values, got)), name


def test_sketch_band_holds_the_sure_rows_and_nothing_outside(spark, data_root):
    folder = f"{data_root}/sf0.01"
    values = _sorted_totals(spark, folder)
    n = len(values)
    e = math.ceil(n / 10000)

    def v(k):
        return values[min(max(k, 1), n) - 1]

    a, b = max(1, math.ceil(D("0.1") * n)), max(1, math.ceil(D("0.9") * n))
    band = [r.total_value for r in batch.approx_percentile_band(spark, folder).collect()]
    inside = [x for x in values if v(a + e) <= x <= v(b - e)]
    assert sorted(x for x in band if v(a + e) <= x <= v(b - e)) == inside
    assert all(v(a - e) <= x <= v(b + e) for x in band)


def test_all_in_one_run_shape(spark, data_root):
    rows = batch.prototype_report_run(spark, f"{data_root}/sf0.001").collect()
    metrics = {r.metric: r.value for r in rows if r.section == "metric"}
    assert set(metrics) == {"mean_value", "median_value", "p10", "p90"}
    for segment in ("above_mean", "in_band"):
        seg = sorted((r for r in rows if r.section == segment), key=lambda r: r.position)
        assert 0 < len(seg) <= 10
        assert [r.position for r in seg] == list(range(1, len(seg) + 1))
        assert [r.total_value for r in seg] == sorted(r.total_value for r in seg)
    assert all(
        metrics["p10"] <= float(r.total_value) <= metrics["p90"] for r in rows if r.section == "in_band"
    )
