import json
import pickle
from operator import itemgetter
from types import SimpleNamespace

import pytest

from monthcast.cli import main
from monthcast.queries import features_sql
from tests.builders import collect_sorted_tuples
from tests.sql_comparison import assert_matches_sql


def make_run_args(data_dir):
    return [
        "--run-time",
        "2024-04-21 06:00:00",
        "--trees",
        f"{data_dir}/model_nodes.parquet",
        "change_full",
    ]


def test_from_csv_estimates_single_series_with_pickled_model(spark, tmp_path):
    header = "FechaFiltro,Origen,Users,Sessions,Pageviews\n"
    paths = {
        name: tmp_path / name for name in ("daily", "monthly", "pickled", "output")
    }
    paths["daily"].write_text(
        header + "2024-02-01,Radio,10,1,1\n2024-02-01,Portal,99,1,1\n"
    )
    paths["monthly"].write_text(header + "2024-01-31,Radio,301.0,1,1\n")
    model = SimpleNamespace(feature_name_=["Users_d1"], predict=itemgetter("Users_d1"))
    paths["pickled"].write_bytes(pickle.dumps(model))
    main(
        [
            "from-csv",
            "--origin=Radio",
            "--site-id=0",
            *(f"--{name}={path}" for name, path in paths.items()),
        ]
    )
    result_df = spark.read.parquet(str(paths["output"]))
    assert collect_sorted_tuples(result_df) == [
        (0, "day", "20240201", 150.5),
        (0, "month", "202402", 150.0),
    ]


def test_queries_are_listed_and_run_by_name(spark, data_dir, folder, capsys):
    main(["list"])
    assert "monthly_targets: Each site's monthly users" in capsys.readouterr().out
    output_path = (folder / "targets").path
    main(["query", "monthly_targets", "--data", data_dir, "--output", output_path])
    assert_matches_sql(
        spark.read.parquet(output_path), features_sql.MONTHLY_TARGETS, data_dir
    )
