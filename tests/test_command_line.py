"""End-to-end tests for the CLI commands and job files. All records, hosts and passwords are synthetic."""

import json
from pathlib import Path

import pytest

from tests import expected, plain
from tests.made_up import IP_RANGE_LINES
from tests.tables import assert_rows
from topicflow.cli import main
from topicflow.job_file import REGIONAL_MODES, STATEFUL_MODES, BadJobFile, JobFile
from topicflow.jobs.duckdb_sql import CHECKED_ADDRESS_LINES
from topicflow.jobs.history import RecoverableTable
from topicflow.plans.compile import TopicConfig, compile_sql_plans
from topicflow.plans.known_topics import SCHEMAS
from topicflow.reports.duckdb_sql import OFFSET_GAPS
from topicflow.sources.tables import read_table

EXAMPLES = Path(__file__).parents[1] / "examples"

pytestmark = pytest.mark.usefixtures("spark")


@pytest.mark.parametrize("mode, kind", (STATEFUL_MODES | REGIONAL_MODES).items())
def test_stateful_and_regional_modes_build_expected_job_type(
    spark, made_up, mode, kind
):
    toml = f'mode = "{mode}"\nfolder = "unused"\nsource.path = "unused"\nranges = "{made_up.folder}/ip_ranges.parquet"'
    assert isinstance(JobFile.parse(toml).build(spark), kind)


def test_secrets_are_resolved_from_environment_variables(monkeypatch):
    monkeypatch.setenv("STORE_PASSWORD", "made-up")
    toml = """
        mode = "resends"
        folder = "f"
        [source]
        servers = "b:1"
        options."kafka.ssl.key.password" = "$STORE_PASSWORD"
    """
    source = JobFile.parse(toml).record_source()
    assert source.reader_options(None)["kafka.ssl.key.password"] == "made-up"
    assert "made-up" not in repr(source)
    with pytest.raises(BadJobFile, match="servers"):
        JobFile.parse(toml.replace('servers = "b:1"', "")).record_source()


@pytest.mark.parametrize(
    "example", sorted(EXAMPLES.glob("*.toml")), ids=lambda path: path.stem
)
def test_example_job_files_are_valid(spark, example):
    job_file = JobFile.parse(example.read_text())
    job_file.record_source()
    sql_configs = [
        TopicConfig(topic, **config)
        for topic, config in job_file.topics.items()
        if "sql_text" in config
    ]
    assert not compile_sql_plans(spark, sql_configs).refused


def test_run_and_sql_commands_write_results(spark, made_up, tmp_path):
    def run_command(*command):
        output_path = f"{tmp_path}/{len(list(tmp_path.iterdir()))}"
        main([*command, "--data", made_up.folder, "--output", output_path])
        return spark.read.parquet(output_path)

    assert_rows(run_command("run", "offset_gaps"), made_up.sql(OFFSET_GAPS))
    forecast_df = run_command("run", "volume_forecast", "--set", "first_day=2024-12-20")
    assert str(forecast_df.selectExpr("min(day)").first()[0]) == "2024-12-20"
    counts_df = run_command(
        "sql",
        "SELECT parse_gender(1) AS sex, count(*) AS n FROM tbl_filtered_data GROUP BY 1",
    )
    assert_rows(counts_df, [("男", len(made_up.rows("track_events")))])


def test_backfill_and_recover(spark, made_up, folder):
    source_args = ["--data", made_up.folder, "--topic", "push_receipt"]
    main(
        [
            "backfill",
            *source_args,
            "--folder",
            f"{folder}/days",
            "--first-day",
            "2024-12-31",
            "--last-day",
            "2024-12-31",
        ]
    )
    day_records = [
        record
        for record, _ in made_up.decoded("push_receipt")
        if str(plain.log_day(record)) == "2024-12-31"
    ]
    assert spark.read.parquet(f"{folder}/days/records").count() == len(day_records) > 0
    main(["recover", *source_args, "--folder", f"{folder}/recovered"])
    json_records = [
        record
        for record in made_up.records("push_receipt")
        if plain.as_object(record.payload) is not None
    ]
    table = RecoverableTable(spark, f"{folder}/recovered", SCHEMAS["push_receipt"])
    assert_rows(
        table.output.read(spark).select("partition_no", "msg_offset"),
        map(expected.position, json_records),
    )


def test_addresses_command_validates_each_line(spark, made_up, folder, tmp_path):
    (tmp_path / "addresses.txt").write_text("\n".join(IP_RANGE_LINES))
    main(["addresses", f"{tmp_path}/addresses.txt", "--folder", folder])
    checked = [
        row
        for row in made_up.sql(CHECKED_ADDRESS_LINES)
        if row[0] <= len(IP_RANGE_LINES)
    ]
    ranges_df, rejects_df = (
        spark.read.parquet(f"{folder}/{name}")
        for name in ("ip_ranges.parquet", "rejects")
    )
    assert_rows(
        ranges_df.drop("line_no", "file_name", "line_in_file"),
        [row[2:] for row in checked if row[1] == "ok"],
    )
    expected_rejects = [
        ("addresses.txt", row[0], *row[:2]) for row in checked if row[1] != "ok"
    ]
    assert_rows(
        rejects_df.select("file_name", "line_in_file", "line_no", "status"),
        expected_rejects,
    )
