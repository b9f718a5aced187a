import json

from ledgerloom.cli import main


def test_transaction_pipeline_commands_end_to_end(spark, tmp_path, capsys):
    source, landing, warehouse = (
        str(tmp_path / name) for name in ("source", "landing", "warehouse")
    )
    assert (
        main(
            ["generate", source, "--rows", "2000", "--batch-date", "2024-01-01"], spark
        )
        == 0
    )
    assert (
        main(["ingest", "--source", source, "--landing", landing, "--strict"], spark)
        == 1
    )

    assert (
        main(
            [
                "publish",
                "--landing",
                str(tmp_path / "mistyped"),
                "--warehouse",
                warehouse,
            ],
            spark,
        )
        == 1
    )

    nightly_args = [
        "nightly",
        "--source",
        source,
        "--landing",
        landing,
        "--warehouse",
        warehouse,
    ]
    assert (
        main(
            [*nightly_args, "--min-rows", "2000", "--as-of", "2023-12-31", "--strict"],
            spark,
        )
        == 0
    )
    assert (
        spark.sql("select sum(frequency) from marts.churn_rfm_mart").first()[0] == 2000
    )

    capsys.readouterr()
    assert main(["analyse", "--landing", landing], spark) == 0
    assert [
        len(results) for results in json.loads(capsys.readouterr().out).values()
    ] == [3, 2]

    # The same seed generates duplicate transactions, which violates the landing table's unique key.
    assert (
        main(
            ["generate", source, "--rows", "2000", "--batch-date", "2024-01-02"], spark
        )
        == 0
    )
    assert (
        main(
            ["ingest", "--source", source, "--landing", landing, "--min-rows", "2000"],
            spark,
        )
        == 0
    )
    assert (
        main(
            ["check", "--landing", landing, "--warehouse", warehouse, "--strict"], spark
        )
        == 1
    )
    assert (
        spark.read.parquet(f"{warehouse}/quality_report")
        .where("not passed")
        .first()
        .failures
        == 2000
    )

    changes_args = [
        "changes",
        "--warehouse",
        warehouse,
        "--out",
        str(tmp_path / "changes"),
    ]
    assert main(changes_args, spark) == 1
    assert (
        main(
            [
                "ingest",
                "--source",
                source,
                "--landing",
                landing,
                "--min-rows",
                "2000",
                "--audit",
            ],
            spark,
        )
        == 0
    )
    assert "staged_defaults" in capsys.readouterr().out
    assert (
        main(
            [
                "publish",
                "--landing",
                landing,
                "--warehouse",
                warehouse,
                "--as-of",
                "2024-01-01",
            ],
            spark,
        )
        == 0
    )
    assert main(changes_args, spark) == 0
    assert {
        row.change_type for row in spark.read.parquet(changes_args[-1]).collect()
    } == {"updated"}

    assert [
        main(["restore", build, "--warehouse", warehouse], spark)
        for build in ("9", "1")
    ] == [1, 0]
    assert (
        main(["repair", "--warehouse", warehouse, "--database", "moved_marts"], spark)
        == 0
    )
    assert all(
        "/build-1/" in path
        for path in spark.table("moved_marts.churn_rfm_mart").inputFiles()
    )
    capsys.readouterr()
    assert main(["builds", "--warehouse", warehouse], spark) == 0
    assert capsys.readouterr().out.endswith(
        "3 churn_rfm_mart default_risk_mart ltv_history_mart\n"
    )

    assert (
        main(
            [
                "stream",
                "landing",
                "--folder",
                source,
                "--root",
                str(tmp_path / "stream"),
            ],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "stream" / "landing")).count() == 4000


def test_forecasting_and_query_commands(spark, awkward_dir, tmp_path):
    series_args = [
        "--readings",
        f"{awkward_dir}/demand_series.parquet",
        "--horizon",
        "7",
        "--order",
        "1",
        "1",
        "0",
    ]
    assert (
        main(["forecast", *series_args, "--out", str(tmp_path / "forecast")], spark)
        == 0
    )
    assert (
        spark.read.parquet(str(tmp_path / "forecast"))
        .selectExpr("max(step)")
        .first()[0]
        == 7
    )
    assert (
        main(
            [
                "backtest",
                *series_args,
                "--out",
                str(tmp_path / "gate"),
                "--threshold",
                "0.001",
                "--strict",
            ],
            spark,
        )
        == 1
    )
    assert (
        main(
            [
                "arima",
                *series_args,
                "--order",
                "0",
                "2",
                "0",
                "--out",
                str(tmp_path / "arima"),
            ],
            spark,
        )
        == 0
    )
    forecasts = spark.read.parquet(str(tmp_path / "arima" / "forecasts")).collect()
    assert {(row.p, row.d, len(row.forecasts)) for row in forecasts} == {
        (1, 1, 7),
        (0, 2, 7),
    }
    assert (
        main(["decompose", *series_args[:2], "--out", str(tmp_path / "split")], spark)
        == 0
    )
    assert {path.name for path in (tmp_path / "split").iterdir()} == {
        "models",
        "parts",
        "skipped_series",
    }
    assert (
        main(
            [
                "query",
                "column_profile",
                awkward_dir,
                "--out",
                str(tmp_path / "profile"),
            ],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "profile")).count() == 11
