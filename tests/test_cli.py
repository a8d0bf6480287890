"""Tests for the CLI, run with a configuration file against a replayed crawl."""

import json
from pathlib import Path

import pytest

from snapshotlake import cli
from snapshotlake.config import Config
from snapshotlake.functions.keys import snapshot_prefix
from snapshotlake.plans.landing import DEFAULT_FIELDS
from tests.samples import (
    CATALOG_LOG,
    DAY_1,
    DAY_10,
    STATS_LOG,
    make_staged_document,
    make_staged_title,
)
from tests.support import list_data_files, make_df, collect_sorted, write_tables


@pytest.fixture
def config(spark, folder, prefix):
    path = Path(folder, "snapshotlake.toml")
    write_tables(folder, catalog_responses=CATALOG_LOG, stats_responses=STATS_LOG)
    time_zone = spark.conf.get("spark.sql.session.timeZone")
    path.write_text(
        f'root = "{folder}/store"\nresponse_logs = "{folder}"\nnamespace_prefix = "{prefix}"\n'
        f'[spark]\n"spark.sql.session.timeZone" = "{time_zone}"\n'
    )
    return path


@pytest.fixture
def run(config, capsys):
    """Provide a command runner that returns the parsed JSON output, or the exit code on failure."""

    def run_command(command):
        exit_code = cli.main(["--config", str(config), *command.split()])
        return exit_code or json.loads(capsys.readouterr().out)

    return run_command


def put_array(root, dataset, records):
    key = f"{snapshot_prefix(dataset, DAY_1)}/{dataset}.json"
    Path(root, key).parent.mkdir(parents=True)
    Path(root, key).write_text(json.dumps(records))
    return key


def test_daily_pipeline_runs_end_to_end(spark, run, folder):
    summary = run(f"daily --day {DAY_1} --day {DAY_10}")
    assert summary["lake"] == {"all_anime": 4, "anime_stats": 3, "anime_scores": 5}
    assert summary["warehouse"] == {
        "titles": 4,
        "counters": 2,
        "scores": 3,
        "report": 4,
    }

    run(f"lookup --id 1 --first {DAY_10} --output {folder}/by_id")
    run(f"lookup --title Alpha --output {folder}/by_title")
    by_id_df, by_title_df = (
        spark.read.parquet(f"{folder}/{name}") for name in ("by_id", "by_title")
    )
    assert collect_sorted(by_id_df, "anime_title", "total") == [
        ("Alpha", 11),
        ("Alpha II", 11),
    ]
    assert collect_sorted(by_title_df, "load_date", "votes_10") == [
        (DAY_1, 3),
        (DAY_10, 4),
    ]

    assert len(run("init-warehouse --reset")["tables"]) == 6
    assert run("refresh-report") == {"report": 0}


def test_stages_run_individually_with_sampling_and_extra_fields(
    spark, run, config, prefix
):
    config.write_text(
        f"fields = {json.dumps([*DEFAULT_FIELDS, 'episodes'])}\n{config.read_text()}"
    )
    assert run(f"ingest --day {DAY_1} sample -n 1")["records"] == 3
    assert run(f"land-catalog --day {DAY_1} sample -n many")["records"] == 5
    catalog_prefix = snapshot_prefix("all_anime", DAY_1)
    assert run(f"land-stats {catalog_prefix} sample -n 4")["documents"] == 1
    assert run(f"build-lake --day {DAY_1}") == {
        "all_anime": 3,
        "anime_stats": 1,
        "anime_scores": 2,
    }
    titles_df = spark.sql(
        f"SELECT mal_id, int(episodes) FROM {prefix}anime_lake.all_anime"
    )
    assert collect_sorted(titles_df) == [(1, None), (2, None), (3, 24)]
    assert run(f"load-warehouse --day {DAY_1} --run-id load --strict") == 1
    run(f"ingest --day {DAY_10}")
    assert run(f"load-warehouse --day {DAY_10} --strict")["titles"] == 1
    assert run(f"load-warehouse --day {DAY_1} --run-id load")["titles"] == 3


def test_supports_json_array_snapshots_from_external_crawler(
    spark, run, config, folder
):
    key = put_array(
        f"{folder}/store", "all_anime", [{"mal_id": 8}, {"mal_id": 1}, {"mal_id": 8}]
    )
    assert run(f"land-stats {key}")["documents"] == 3
    assert run(f"build-lake --day {DAY_1}") == 1

    put_array(f"{folder}/other", "all_anime", [{"mal_id": 8}])
    put_array(f"{folder}/other", "anime_stats", [{"mal_id": 8, "data": {"total": 3}}])
    run(f"watch-arrays {folder}/other")
    run(f"compact-lake --day {DAY_1}")
    assert collect_sorted(
        Config.read(config).lake(spark).counters.read(), "mal_id", "total"
    ) == [(8, 3)]
    lake_counts = run(f"build-lake --day {DAY_1} --from-arrays {folder}/other")
    assert lake_counts == {"all_anime": 1, "anime_stats": 1, "anime_scores": 0}

    config.write_text(
        config.read_text() + '[archive_prefixes]\nall_anime = "merged/titles"\n'
    )
    archive_counts = run(f"compact-archive --day {DAY_1} {folder}/other")
    assert archive_counts == {"all_anime": 1, "anime_stats": 1}
    assert (
        len(list_data_files(f"{folder}/store/merged/titles/year=2024/month=2/day=1"))
        == 1
    )


def test_watch_staging_promotes_staged_rows_and_refreshes_report(spark, run, config):
    warehouse = Config.read(config).warehouse(spark)
    staged_rows = (
        [make_staged_title(DAY_1, 1, "Alpha")],
        [make_staged_document(DAY_1, 1, 10, {9: 1})],
    )
    for table, rows in zip(warehouse.staging_tables, staged_rows, strict=True):
        table.append(make_df(spark, table.spec.schema, rows))
    run("watch-staging")
    assert collect_sorted(
        warehouse.report.read(), "anime_title", "total", "votes_9"
    ) == [("Alpha", 10, 1)]
    for lookup_df in (warehouse.by_id.get(1), warehouse.by_title.get("Alpha")):
        assert collect_sorted(lookup_df) == collect_sorted(warehouse.report.read())

    run("clear-staging")
    assert [table.read().count() for table in warehouse.tables] == [0, 1, 1, 1, 1]


def test_runs_query_by_name(spark, run, folder):
    run(f"query crawl_health {folder} --output {folder}/health")
    assert spark.read.parquet(f"{folder}/health").count() == 4


def test_command_fails_on_missing_snapshot_or_invalid_config(run, config, caplog):
    assert run(f"build-lake --day {DAY_1}") == run("stage-to-database") == 1
    config.write_text('root = "here"\nworker = 2\n')
    assert run("ingest") == 1
    assert (
        "no snapshot for 2024-02-01" in caplog.text
        and "unknown settings: worker" in caplog.text
    )


def test_example_config_matches_defaults():
    example = Config.read(Path(__file__).parents[1] / "example.toml")
    defaults = Config(example.root)
    assert tuple(example.fields) == defaults.fields
    assert example.requests_per_second == defaults.requests_per_second
