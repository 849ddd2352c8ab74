"""Schema-valid edge-case rows to append to the test tables. All data, including the malformed CSV, is synthetic."""

import math
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from monthcast.schemas import TABLE_SCHEMAS
from tests.builders import make_measurement

ZEROS, NULLS, HUGE, NO_MONTHS, ONLY_PARTIAL, LATE, MISSPELLED = range(1, 8)

_HEADER = "FechaFiltro,Origen,Users,Sessions,Pageviews"
_DELIVERED_AT = datetime(2024, 4, 1)


def _make_date_range(start_date, n_days):
    return [
        str(date.fromisoformat(start_date) + timedelta(days=offset))
        for offset in range(n_days)
    ]


def _make_shared_daily_rows():
    return [
        *(
            make_measurement(date_str, 0, site=ZEROS)
            for date_str in _make_date_range("2024-01-28", 75)
        ),
        *(
            make_measurement(date_str, i % 3 - 1, site=NULLS)
            for i, date_str in enumerate(_make_date_range("2024-03-01", 9))
        ),
        *(
            make_measurement(date_str, None, site=NULLS)
            for date_str in _make_date_range("2024-03-09", 3)
        ),
        *(
            make_measurement(date_str, 7, site=NULLS)
            for date_str in _make_date_range("2024-03-12", 25)
        ),
        *(
            make_measurement(date_str, 2**33 + i**4, site=HUGE)
            for i, date_str in enumerate(_make_date_range("2024-03-25", 20))
        ),
        *(
            make_measurement("2024-04-02", 5, view % 7, site=HUGE, view=view)
            for view in range(200)
        ),
        *(
            make_measurement(date_str, 9, site=NO_MONTHS)
            for date_str in ("2023-12-31", "2024-02-29", "2024-04-03")
        ),
        make_measurement(None, 4, site=NULLS),
        make_measurement("2024-04-02", 4, site=NULLS, origin=None),
        *(
            make_measurement("2024-04-02", 3, site=MISSPELLED, origin=origin)
            for origin in (
                "portal",
                "PORTAL  ",
                " Portal",
                "Portal\t",
                "Portal\xa0",
                "Pórtal",
                "",
                "x" * 9000,
            )
        ),
    ]


def _make_daily_rows():
    return [
        *_make_shared_daily_rows(),
        make_measurement("2024-03-27", 10, site=LATE, loaded="2024-03-28 06:00:00"),
        make_measurement(
            "2024-03-28", 20, site=LATE, loaded="2024-03-29 06:00:00.000001"
        ),
        make_measurement("2024-03-28", 21, site=LATE, loaded="2024-04-20 00:00:00"),
        make_measurement("2024-03-29", 30, site=LATE, loaded="2024-03-01 00:00:00"),
        make_measurement("2024-03-30", 40, None, site=LATE),
        make_measurement("2024-03-31", 50, site=LATE, loaded="2024-04-01 00:00:00"),
        make_measurement("2024-04-01", 60, site=LATE),
    ]


def _partial():
    return [
        *_make_shared_daily_rows(),
        make_measurement("2024-04-02", 3, site=ONLY_PARTIAL),
        make_measurement("2024-05-02", 3, site=ZEROS),
    ]


def _make_monthly_rows():
    return [
        *(
            make_measurement(date_str, 0, site=ZEROS)
            for date_str in ("2023-11-30", "2024-01-31", "2024-02-01", "2024-03-31")
        ),
        make_measurement("2024-02-29", 0, site=NULLS),
        make_measurement("2024-03-31", None, site=NULLS),
        make_measurement(None, 5, site=NO_MONTHS),
        make_measurement("2024-02-29", 2**40, site=HUGE),
        make_measurement("2024-03-01", 2**41, site=HUGE),
        make_measurement("2024-03-31", 17, site=HUGE, origin="portal "),
        make_measurement("2024-03-31", 8, site=MISSPELLED, origin="PORTAL"),
        make_measurement("2020-12-31", 1, site=LATE),
        make_measurement("2024-01-31", 100, site=LATE),
        make_measurement("2024-01-31", 5, site=LATE, loaded="2024-03-31 03:00:00"),
        make_measurement("2024-02-29", 200, site=LATE, loaded="2024-03-29 03:00:00"),
        make_measurement("2024-02-29", -1, site=LATE, loaded="2024-03-30 03:00:00"),
    ]


def _make_export_rows():
    invalid_lines = [
        '2024-01-02,"Portal,1,2,3',
        '2024-01-02,Por"tal,1,2,3',
        '2024-01-02,"Portal"x,1,2,3',
        "2024-02-30,Portal,1,2,3",
        "2024-01-02 24:00:00,Portal,1,2,3",
        " 2024-01-02,Portal,x,2,3",
        "2024-01-02,Portal,9223372036854775808,2,3",
        "2024-01-02,Portal,1e3,2,3",
        "2024-01-02,Portal,1.,2,3",
        " ",
        "2024-01-02,Portal,1,2,3\r",
    ]
    valid_lines = [
        '"2024-01-03 23:59:59","Portal","-0.9","007",""',
        ",,,,",
        "",
        '2024-01-04,"a ""b"", c",1,2,3',
    ]
    exports = [
        (NULLS, "daily", "\n".join([_HEADER, *valid_lines, *invalid_lines])),
        (ZEROS, "Daily", "\r\n".join([_HEADER, *valid_lines, ""])),
        (
            ZEROS,
            "monthly",
            '"Users",Users,Origen,FechaFiltro,Sessions,Pageviews\n5,x,Portal,2023-12-31,1,1',
        ),
        (ZEROS, "weekly", "nothing"),
        (HUGE, "daily", _HEADER),
        (HUGE, "daily", f"{_HEADER}\r"),
        (HUGE, "daily", f"\n{_HEADER}\n2024-01-02,Portal,1,2,3"),
        (HUGE, "daily", ""),
        (HUGE, None, None),
        (HUGE, "estimate_daily", "site_id,ukey,estimate,fechacreacion\n1,20240101,2,"),
    ]
    return [
        (file_id, site, target, _DELIVERED_AT, text)
        for file_id, (site, target, text) in enumerate(exports)
    ]


def _make_daily_estimate_rows():
    estimates = (-1.5, math.inf, math.nan, None, -2.25, 0.0, 3.0, 100.0)
    return [
        *((HUGE, f"202403{i + 10}", value, None) for i, value in enumerate(estimates)),
        *((HUGE, ukey, 1.0, "nan") for ukey in ("20240230", "20241301", "00000000")),
        (NULLS, "20240301", None, "2024-03-02 06:00:00"),
    ]


def _make_monthly_estimate_rows():
    return [
        (LATE, 202403, 150, "2024-03-29 06:00:00"),
        (LATE, 202402, None, "2024-02-30 06:00:00"),
        (ZEROS, 202402, -5, None),
        (ZEROS, 202403, 5, "2024-03-05"),
        (ZEROS, 202404, 0, "2024-03-20 06:00:00"),
    ]


def _make_change_rows():
    ukeys = (
        "20240310",
        "20240310 ",
        "'20240310",
        "",
        " ",
        "'",
        "'nan'",
        "nan",
        None,
        None,
        "a",
        "A",
    )
    return [(100 - i, HUGE, ukey, float(i), "it's") for i, ukey in enumerate(ukeys)]


def _make_order_rows():
    order_date = datetime(1995, 1, 31, 23, 59)
    prices = (math.nan, math.inf, -1.0, None, 999.99)
    return [
        *(
            (-1 - i, None, "odd", price, order_date, "")
            for i, price in enumerate(prices)
        ),
        (-10, 1, "odd", 2000.0, order_date, "x"),
        (-11, 1, "odd", 2000.0, datetime(1995, 1, 1), "x"),
        (-12, 1, None, 1.0, order_date, "x"),
        (-13, 1, "odd", 1.0, None, "x"),
    ]


EDGE_CASE_ROWS = {
    "audience_daily": _make_daily_rows(),
    "audience_partial": _partial(),
    "audience_monthly": _make_monthly_rows(),
    "export_files": _make_export_rows(),
    "estimate_daily": _make_daily_estimate_rows(),
    "estimate_monthly": _make_monthly_estimate_rows(),
    "estimate_changes": _make_change_rows(),
    "sites": [
        (ZEROS, "'''", None, math.nan, "NaN"),
        (NULLS, "año 2020; [a]", "nan", -math.inf, " nan"),
    ],
    "orders": _make_order_rows(),
}


def write_with_edge_case_rows(source_dir, target_dir):
    for name in (*TABLE_SCHEMAS, "orders"):
        table = pq.read_table(source_dir / f"{name}.parquet")
        records = [
            dict(zip(table.column_names, row, strict=True))
            for row in EDGE_CASE_ROWS.get(name, [])
        ]
        edge_cases = pa.Table.from_pylist(records, table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_cases]), target_dir / f"{name}.parquet"
        )
