"""End-to-end tests for the CLI commands, using small synthetic inputs."""

import json
import shlex
import subprocess
import sys
from pathlib import Path

import pytest

import feedlake
from feedlake.cli import COMMANDS, main
from feedlake.operators.cdc import INGEST_DATE
from feedlake.queries.catalog import QUERIES
from feedlake.sources.table import Table
from feedlake.sources.warehouse import Warehouse
from tests.support.build import write_text
from tests.support.compare import (
    assert_same_rows,
    collect_dicts,
    collect_tuples,
    collect_values,
)
from tests.support.expected import expected_rows

ADD_LINE = "A,1,1001,P,B,100,ACME,12.34,34200,123,L,AANON"


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to the test's temporary directory."""
    return lambda command: main(shlex.split(command.replace("@", str(tmp_path))), spark)


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: Table(spark, str(tmp_path / name)).read()


def read_output_lines(folder):
    return sorted(
        line
        for part in folder.rglob("part-*")
        for line in part.read_text().splitlines()
    )


def test_package_runs_as_main_module(tmp_path, stored):
    input_path = write_text(tmp_path / "feed.csv", [ADD_LINE, "A,cut"])
    arguments = [
        "--input",
        input_path,
        "--output",
        tmp_path / "book",
        "--trading-date",
        "2013-04-03",
    ]
    arguments.append("--no-descriptions")
    command = [
        sys.executable,
        "-m",
        "feedlake",
        "--master",
        "local[2]",
        "load-feed",
        *arguments,
    ]
    subprocess.run(
        command, cwd=Path(feedlake.__file__).parents[1], check=True, timeout=300
    )
    assert (stored("book").count(), stored("book_error_records").count()) == (1, 1)


def test_load_feed_streams_files_once_and_reloads_on_append(run, stored, tmp_path):
    write_text(
        tmp_path / "codes.csv",
        ["code_set,code,description", "buy_sell_indicator,B,Buy"],
    )
    command = "load-feed --input @/in --output @/book --trading-date 2014-01-02 --codes @/codes.csv"
    for name in ("first", "second"):
        write_text(tmp_path / f"in/{name}.csv", [ADD_LINE, ""])
        run(f"{command} --checkpoint @/progress")
    assert (stored("book").count(), stored("book_error_records").count()) == (2, 2)
    run(f"{command} --append")
    enriched_rows = collect_tuples(
        stored("book"), "buy_sell_indicator_descr", "string(date)"
    )
    assert enriched_rows == [("Buy", "2014-01-02 00:00:00")] * 4


def test_close_day_requires_codes_or_no_descriptions_flag(run, stored, tmp_path):
    write_text(tmp_path / "feed.csv", [ADD_LINE])
    command = "close-day --input @/feed.csv --output @/day --trading-date 2013-04-03"
    with pytest.raises(SystemExit, match="--codes"):
        run(command)
    run(f"{command} --no-descriptions")
    assert collect_values(stored("day/open_orders"), "shares") == [100]


def test_json_commands(spark, run, stored, tmp_path):
    write_text(
        tmp_path / "in/a.json", ['{"to":"x","n":"1"}', '{"to":"y","n":2,"m":3}', "{"]
    )
    write_text(tmp_path / "schema.json", ['[{"name":"n","type":"INTEGER"}]'])
    write_text(
        tmp_path / "f.py",
        ["def transform(text):", "    return text.replace('to', 'at')"],
    )
    run(
        "load-json --input @/in --schema @/schema.json --output @/fixed --dead-letters @/bad"
    )
    assert (collect_values(stored("fixed"), "n"), stored("bad").count()) == ([1, 2], 1)
    run("export-dead-letters --table @/bad --output @/again")
    assert read_output_lines(tmp_path / "again") == ["{"]
    run("append-json --input @/in --output @/growing --hint n=INT64 --by-day")
    run(
        "append-json --input @/in --output @/growing --scripts @/f.py --checkpoint @/progress"
    )
    assert stored("growing").columns == [INGEST_DATE, "m", "n", "to", "at"]
    run(
        "fan-out --input @/in --warehouse @/tables --dead-letters @/bad"
        " --dataset web --dataset-field site --table-field to"
    )
    tables = Warehouse(spark, str(tmp_path / "tables")).tables()
    assert tables.keys() == {("web", "x"), ("web", "y")}


def test_text_commands(run, tmp_path):
    write_text(tmp_path / "in/a.txt", ["a b"])
    write_text(tmp_path / "f.py", ["transform, words = str.upper, str.split"])
    run("map-text --input @/in --output @/upper --scripts @/*.py")
    run(
        "map-text --input @/in --output @/words --scripts @/*.py --function words --flat"
    )
    run("archive --input @/in --output @/archive --checkpoint @/progress --shards 0")
    outputs = [
        read_output_lines(tmp_path / name) for name in ("upper", "words", "archive")
    ]
    assert outputs == [["A B"], ["a", "b"], ["a b"]]
    run("publish --input @/in --output @/out --checkpoint @/published --suffix .txt")
    assert [
        path.read_text() for path in tmp_path.glob("out/output*-0-00-of-01.txt")
    ] == ["a b\n"]


def test_cdc_commands(spark, run, stored, tmp_path, odd_dir):
    staging_table = Table(spark, str(tmp_path / "log"), partition_by=INGEST_DATE)
    staging_table.append(spark.read.parquet(f"{odd_dir}/position_staging.parquet"))
    run("expire --staging @/log --as-of 2013-04-03")
    assert_same_rows(
        collect_dicts(stored("log")), expected_rows("cdc_staging_expiry", odd_dir)
    )
    run(
        f"merge --staging @/log --replica @/replica --initial {odd_dir}/position_replica.parquet"
        " --keys id --tie-breakers change_id --as-of 2013-04-03"
    )
    assert_same_rows(
        collect_dicts(stored("replica")), expected_rows("cdc_merge", odd_dir)
    )
    run(
        f"replicate --input {odd_dir}/change_mess* --warehouse @/copy --dead-letters @/bad"
        " --checkpoint @/progress --as-of 2013-04-03 --replica-dataset all --replica-table rows"
    )
    replica_df = stored("copy/replicas/all/rows")
    assert replica_df.count() == len(expected_rows("stream_cdc_replicate", odd_dir))


def test_entity_commands(run, stored, tmp_path):
    write_text(tmp_path / "people.csv", ["login,age", "ann,7", "bob,9", ",3"])
    run(
        "query-to-entities --view people=@/people.csv --store @/store --kind Person"
        " --query 'SELECT login, int(age) AS age FROM people' --key-column login"
    )
    run("count-schemas --store @/store --output @/census")
    (schema_count,) = map(json.loads, read_output_lines(tmp_path / "census"))
    assert schema_count == {"schema": '{"age":"INTEGER_VALUE"}', "count": 2}
    age_filter = "try_variant_get(document, '$.age.integerValue', 'int') > 8"
    run(
        f'export-entities --store @/store --kind Person --where "{age_filter}" --output @/export'
    )
    run("import-entities --input @/export --store @/other --strict")
    run("delete-entities --input @/export --store @/store")
    assert collect_values(stored("other"), "key_path") == [
        '[{"kind":"Person","name":"bob"}]'
    ]
    assert collect_values(stored("store"), "key_path") == [
        '[{"kind":"Person","name":"ann"}]'
    ]


def test_query_output_can_be_compacted_and_shown(run, stored, odd_dir, capsys):
    run(f"query --name feed_load_reconcile --data {odd_dir} --output @/report")
    run("compact --table @/report")
    assert "/report/data/" in capsys.readouterr().out
    run("show --table @/report")
    assert "file0" in capsys.readouterr().out
    assert_same_rows(
        collect_dicts(stored("report")), expected_rows("feed_load_reconcile", odd_dir)
    )


def test_every_command_and_query_is_documented():
    root = Path(feedlake.__file__).parents[1]
    docs_text = (root / "README.md").read_text() + (
        root / "docs/queries.md"
    ).read_text()
    names = [*(command.name for command in COMMANDS), *QUERIES]
    assert [name for name in names if f"`{name}`" not in docs_text] == []
