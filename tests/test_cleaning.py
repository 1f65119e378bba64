"""Clean lines, rejects and per-file repairs on small hand-made uploads with odd rows."""

from __future__ import annotations

import datetime as dt

from clientele.operators import cleaning
from clientele.sources.schemas import ORDER_LINES

T0 = dt.datetime(2024, 1, 1, 8, 0, 0)


def _line(upload, row, cust, order, date, product="P-00001", sales=10.0, loaded=T0, **kw):
    base = {f.name: None for f in ORDER_LINES.fields}
    base.update(upload_id=upload, file_row=row, company_id=1, customer_id=cust, customer_name="Name",
                order_id=order, order_date=date, product_id=product, sales=sales, loaded_at=loaded)
    base.update(kw)
    return tuple(base[f.name] for f in ORDER_LINES.fields)


def _lines(spark, rows):
    return spark.createDataFrame(rows, ORDER_LINES)


def test_clean_keeps_first_arrival_and_rejects_bad_rows(spark):
    # Made-up upload rows: spaced and lower-case ids, junk dates, an exact copy and a later re-upload.
    rows = [
        _line(1, 1, " C-0001 ", "O1", "2023-05-01", sales=float("nan")),
        _line(1, 1, " C-0001 ", "O1", "2023-05-01", sales=float("nan")),
        _line(2, 7, "c-0001", "O1", "2023-05-01", sales=99.0, loaded=T0 + dt.timedelta(days=3)),
        _line(1, 2, "C0002", "O2", "2023-02-30"),
        _line(1, 3, "---", "O3", "2023-05-02"),
        _line(1, 4, "C-0003", "O4", "31/12/2022"),
        _line(1, 5, "C-0003", "O5", "2023-06-01", product="p_00002 ", category=" Office ", postal_code="PC 38-427"),
    ]
    clean = {r.order_id: r for r in cleaning.clean_order_lines(_lines(spark, rows)).collect()}
    assert set(clean) == {"O1", "O5"}
    assert clean["O1"].customer_key == "c0001" and clean["O1"].sales == 0.0 and clean["O1"].upload_id == 1
    assert clean["O1"].profit == 0.0 and clean["O1"].quantity == 1 and clean["O1"].category == "unknown"
    assert clean["O5"].product_key == "p00002" and clean["O5"].category == "office"
    assert clean["O5"].postal_digits == "38427"
    reasons = {r.order_id: r.reason for r in cleaning.rejected_order_lines(_lines(spark, rows)).collect()}
    assert reasons == {"O2": "bad_order_date", "O3": "bad_customer_id", "O4": "bad_order_date"}


def test_forward_fill_across_blocks_matches_a_loop(spark):
    dates = [None, "N/A", "2023-01-05", None, "", "2023-01-03", "bad", None, None, "2023-02-01"]
    rows = [_line(9, i + 1, "C1", f"O{i}", d) for i, d in enumerate(dates)]
    rows += [_line(8, 1, "C1", "X", None), _line(8, 2, "C1", "Y", "junk")]  # an upload without any valid date
    got = {(r.upload_id, r.file_row): (r.order_day, r.filled) for r in
           cleaning.forward_fill_order_dates(_lines(spark, rows), block_rows=3).collect()}
    valid = [dt.date.fromisoformat(d) if d and d[:2] == "20" else None for d in dates]
    first = min(v for v in valid if v)
    carry, expected = None, {}
    for i, v in enumerate(valid):
        carry = v or carry
        expected[(9, i + 1)] = (v or carry or first, v is None)
    expected[(8, 1)] = (None, True)
    expected[(8, 2)] = (None, True)
    assert got == expected


def test_numeric_and_mode_fills_per_upload(spark):
    rows = [
        _line(1, 1, "C1", "O1", "2023-01-01", quantity=1, category="A", region=None),
        _line(1, 2, "C1", "O2", "2023-01-01", quantity=3, category="B", region="east"),
        _line(1, 3, "C1", "O3", "2023-01-01", quantity=None, category=None, region="east", sales=None),
        _line(1, 3, "C1", "O3", "2023-01-01", quantity=None, category=None, region="east", sales=None),
        _line(1, 4, "C1", "O4", "2023-01-01", quantity=10, category="B", region="West"),
        _line(1, 5, "C1", "O5", "2023-01-01", quantity=None, category="A", region=None),
    ]
    nums = {r.file_row: r for r in cleaning.fill_missing_numeric(_lines(spark, rows)).collect()}
    assert nums[3].quantity == 3.0 and nums[5].quantity == 3.0 and nums[3].sales == 0.0
    assert nums[1].num_of_returns is None
    text = {r.file_row: r for r in cleaning.fill_category_mode(_lines(spark, rows)).collect()}
    assert text[3].category == "A" and text[1].region == "east" and text[1].segment == "Unknown"


def test_recent_activity_matches_brute_force(spark, small):
    from clientele.operators import customers
    from clientele.plans.base import Workspace

    clean = Workspace(spark, small).clean
    lines = clean.select("company_id", "customer_key", "order_day").toPandas()
    got = {(r.company_id, r.customer_key): r for r in customers.recent_activity_change(clean).collect()}
    groups = lines.groupby(["company_id", "customer_key"])["order_day"]
    assert len(got) == groups.ngroups
    for key, days in groups:
        last, first = max(days), min(days)
        recent = sum((last - d).days < 0.3 * max((last - first).days, 1) for d in days)
        r = got[key]
        assert (r.recent_lines, r.total_lines) == (recent, len(days))
        assert r.reduced_activity == int((recent - 0.3 * len(days)) / (0.3 * len(days)) < -0.1)
