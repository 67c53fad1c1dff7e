import pytest

from countywise import cli
from countywise.jobs import JOBS
from countywise.storage.tables import Table
from tests.support import read_rows, to_tuples
from tests.test_streams import delete_last_commits


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_list_describes_every_job(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_run_writes_report_to_table_named_after_job(spark, inputs, out_dir, capsys):
    inputs.add("county_records", [{"fips_county": "27031"}])
    cli.main(["run", "frequent_counties", "--input", inputs.path, "--output", out_dir])
    assert "27031" in capsys.readouterr().out
    assert Table(spark, out_dir, "frequent_counties").read().count() == 1


def test_compacts_landing_table(spark, inputs, out_dir):
    inputs.add("topic_messages", [{"value": b"{}"}])
    cli.main(["run", "land_messages", "--input", inputs.path, "--output", out_dir])
    cli.main(["compact", "landed_messages", "--output", out_dir])
    table = Table(spark, out_dir, "landed_messages")
    assert table.read().count() == 1 and table.appended_loads() == 0


def test_set_overrides_job_parameter(spark, inputs, out_dir):
    inputs.add("county_records", [{"fips_county": code} for code in ("a", "b", "b")])
    path_args = ["--input", inputs.path, "--output", out_dir]
    cli.main(["run", "frequent_counties", *path_args, "--set", "top=1"])
    assert to_tuples(Table(spark, out_dir, "frequent_counties").read()) == [(1, "b", 2)]


def test_copy_to_writes_result_to_additional_sink(spark, inputs, out_dir):
    inputs.add("county_records", [{"fips_county": "05001"}])
    sink_args = ["--copy-to", "csv", f"path={out_dir}/copy=1", "sep=;"]
    for _ in range(2):
        cli.main(
            [
                "run",
                "frequent_counties",
                "--input",
                inputs.path,
                "--output",
                out_dir,
                *sink_args,
            ]
        )
    assert to_tuples(spark.read.text(f"{out_dir}/copy=1")) == [("1;05001;1",)]


def test_copy_to_writes_each_micro_batch_once(spark, inputs, out_dir):
    sink_args = ["--copy-to", "json", f"path={out_dir}/copy"]
    for pop in (b"1", b"2"):
        delete_last_commits(out_dir)
        inputs.add("topic_messages", [{"value": b'{"pop": %b}' % pop}])
        cli.main(
            [
                "run",
                "land_sound_records",
                "--input",
                inputs.path,
                "--output",
                out_dir,
                *sink_args,
            ]
        )
    assert sorted(to_tuples(spark.read.json(f"{out_dir}/copy").select("pop"))) == [
        (1,),
        (2,),
    ]


def test_refresh_writes_enriched_counties_to_store(tmp_path, capsys):
    (tmp_path / "county_records").mkdir()
    (tmp_path / "county_records" / "all.json").write_text('{"fips_county": "05001"}')
    cli.main(["refresh", "--store", "json", str(tmp_path)])
    assert (
        "05001" in capsys.readouterr().out and (tmp_path / "enriched_counties").exists()
    )


def test_land_ingests_downloaded_file(inputs, tmp_path, capsys):
    (tmp_path / "feed.json").write_text("[{}]")
    cli.main(
        ["land", "county_feed", str(tmp_path / "feed.json"), "--input", inputs.path]
    )
    assert capsys.readouterr().out == "new payloads of county_feed: 1\n"
    assert [row["body"] for row in read_rows(inputs.path, "feed_payloads")] == ["[{}]"]


@pytest.mark.parametrize(
    "option, value, complaint",
    [
        ("--every", "1 minute", "needs a streaming job"),
        ("--kafka", "broker:9092/counts", "needs a job on a topic"),
        ("--kafka", "broker:9092", "is not SERVERS/TOPIC"),
        ("--set", "top=3", "needs a job with that parameter"),
        ("--set", "year", "is not NAME=VALUE"),
    ],
)
def test_rejects_invalid_option(capsys, option, value, complaint):
    with pytest.raises(SystemExit):
        cli.main(["run", "find_one", "--input", "a", "--output", "b", option, value])
    assert complaint in capsys.readouterr().err
