"""End-to-end CLI tests, from text file ingestion to reports."""

from pathlib import Path

import pytest

from routewarden.cli import main
from routewarden.config import Config
from routewarden.queries.scratch import get_empty_jdbc_database
from routewarden.schemas import ROUTES
from tests.rows import SMALL_CASE, values


@pytest.fixture
def config(spark, tmp_path, data_root, monkeypatch) -> Config:
    for name, lines in SMALL_CASE.items():
        (tmp_path / f"{name}.dat").write_text("\n".join(lines) + "\n")
    deliveries = "\n".join(
        f'{name} = "{tmp_path}/{name}.{{dat,csv}}"' for name in SMALL_CASE
    )
    (tmp_path / "routewarden.toml").write_text(
        f'[database]\nname = "{tmp_path.name}"\nlocation = "{tmp_path}/database"\n'
        f"[deliveries]\n{deliveries}\n"
        f'[output]\nfolder = "{tmp_path}/output"\ntime_zone = "Asia/Tokyo"\n'
        f'[feeds]\nparquet = "{data_root}/sf0.001"\n'
    )
    monkeypatch.chdir(tmp_path)
    return Config.read(spark, tmp_path / "routewarden.toml")


def test_cycle_and_downstream_jobs_succeed(config, data_dir, capsys):
    assert main(["cycle", "--at", "2024-01-02T03:04:05"]) == 0
    assert "incomplete_routes" in capsys.readouterr().out
    assert values(config.history.read(), "run_timestamp") == ["2024-01-02 12:04:05"] * 6
    for command in (
        "validate",
        "update-summary monday",
        "merge routes",
        "merge airlines",
        "enforce",
        "clean",
        "repair",
        f"score {data_dir}/route_reviews.parquet",
        "stream daily-quality",
        "readmit",
        "track",
        "merge-airports",
        "cleanup --within-km 0.5",
    ):
        assert main(command.split()) == 0


def test_failures_set_the_exit_code(config, capsys):
    assert main(["check"]) == main(["analyse"]) == 1
    assert main(["report"]) == 0 and "|files" in capsys.readouterr().out
    assert main(["check", "--config", "absent.toml"]) == 2
    assert main(["load", "monday", "--allow-orphans"]) == main(["check"]) == 0


def test_cycle_fails_on_missing_input_file(config, tmp_path, capsys):
    (tmp_path / "routes.dat").unlink()
    assert main(["cycle"]) == 1 and "no delivered routes" in capsys.readouterr().err
    assert config.history.read().isEmpty()


def test_checks_include_streamed_rows(config):
    for command in ("create", "stream load-routes", "stream load-routes", "check"):
        assert main(command.split()) == 0
    routes = config.database.read(ROUTES)
    assert routes.count() == routes.select("route_id").distinct().count() > 0
    assert config.reports.read("missing_airlines", ROUTES.ddl).count() == routes.count()
    assert main(["stream", "upsert-airlines"]) == main(["check"]) == 0
    assert (
        config.reports.read("missing_airlines", ROUTES.ddl).count() < routes.count() / 2
    )


def test_tables_are_exported_and_loaded_over_jdbc(spark, config, tmp_path):
    database = get_empty_jdbc_database(spark)
    with (tmp_path / "routewarden.toml").open("a") as config_file:
        config_file.write(
            f'[relational]\njdbc_url = "{database.url}"\nconnections = 1\n'
        )
    assert Config.read(spark, tmp_path / "routewarden.toml").relational.connections == 1
    for command in (
        "load monday",
        "export",
        "load-relational friday",
        "load-relational friday",
    ):
        assert main(command.split()) == 0
    assert database.read(ROUTES).count() == 20


def test_queries_are_listed_and_saved(spark, data_dir, tmp_path, capsys):
    assert main(["queries"]) == 0 and "top_airlines " in capsys.readouterr().out
    assert (
        main(["query", "top_airlines", data_dir, "--save-to", str(tmp_path / "top")])
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 10


def test_example_config_is_valid(spark):
    example = Config.read(spark, Path(__file__).parents[1] / "routewarden.example.toml")
    assert set(example.deliveries.paths) == set(SMALL_CASE)
    assert example.feeds.files_per_batch and example.reports.path
