"""Round-trip tests for every reader and writer, and tests for working directory resolution."""

import datetime as dt
import itertools
import os
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError

from tallyfold.operators.json_records import explode_json_records
from tallyfold.schemas import AIRCRAFT
from tallyfold.sources import folders
from tallyfold.sources.catalog import Namespace
from tallyfold.sources.csv import read_csv, write_csv
from tallyfold.sources.files import read_html_pages, read_json_records
from tallyfold.sources.jdbc import JdbcTable, create_in_memory_database
from tallyfold.sources.parquet import materialize
from tallyfold.sources.snapshots import DatedSnapshots
from tallyfold.sources.tables import read_table, register_views
from tallyfold.sources.versions import VersionedTables
from tests.support import make_df, collect_sorted_tuples, write_tables

# Synthetic strings built from every three-way combination of these edge-case fragments.
FRAGMENTS = [
    "",
    " ",
    ",",
    ";",
    '"',
    "\\",
    "\n",
    "\r",
    "\t",
    "#",
    "\0",
    "\ufeff",
    "NA",
    "ł🛫",
]
TEXTS = list(
    enumerate(
        [None, *sorted({"".join(p) for p in itertools.product(FRAGMENTS, repeat=3)})]
    )
)
MONDAY, TUESDAY, WEDNESDAY = (dt.date(2023, 5, day) for day in (1, 2, 3))


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    columns = {"first": "string", "id": "bigint", "last": "string"}
    write_csv(
        make_df(spark, [(text, n, text) for n, text in TEXTS], **columns),
        str(tmp_path / "t"),
    )
    result_df = read_csv(spark, str(tmp_path / "t"), columns).select(
        "id", "first", "last"
    )
    assert collect_sorted_tuples(result_df) == [
        (n, text or None, text or None) for n, text in TEXTS
    ]


def test_read_csv_matches_columns_by_header_name(spark, tmp_path):
    lines = [
        ",YEAR,Extra,SEATS",
        "0,1990.0,x,NaN",
        "1,1990,,1.5",
        "2,1.5,,many",
        "3,9007199254740993.00,,",
    ]
    (tmp_path / "raw.csv").write_bytes("\r\n".join(lines).encode())
    result_df = read_csv(
        spark, str(tmp_path), {"seats": "double", "year": "bigint", "tail": "string"}
    )
    assert result_df.collect() == [
        (None, 1990, None),
        (1.5, 1990, None),
        (None,) * 3,
        (None, 2**53 + 1, None),
    ]


def test_read_csv_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Py4JJavaError, match="header"):
        read_csv(spark, str(tmp_path), {"a": "int", "b": "int"}).collect()


def test_snapshot_write_overwrites_only_source_dates(spark, tmp_path):
    columns = {"id": "bigint", "run_date": "date", "text": "string"}
    snapshots = DatedSnapshots(str(tmp_path / "s"), columns, sep=";")
    monday_rows = [(n, MONDAY, text) for n, text in TEXTS]
    initial_df = make_df(
        spark,
        [*monday_rows, (1, TUESDAY, "old"), (2, WEDNESDAY, "withdrawn")],
        **columns,
    )
    assert snapshots.write(initial_df, source=initial_df) == len(monday_rows) + 2
    update_df = make_df(spark, [(None, TUESDAY, "new")], **columns)
    assert (
        snapshots.write(
            update_df, source=initial_df.filter(initial_df.run_date > MONDAY)
        )
        == 1
    )
    assert collect_sorted_tuples(snapshots.read(spark, TUESDAY)) == [
        (None, TUESDAY, "new")
    ]
    assert collect_sorted_tuples(snapshots.read(spark)) == [
        (None, TUESDAY, "new"),
        *monday_rows,
    ]


def test_small_snapshot_writes_one_file_regardless_of_partition_count(spark, tmp_path):
    columns = {"id": "bigint", "run_date": "date"}
    df = make_df(spark, list(enumerate([MONDAY, TUESDAY] * 50)), **columns).repartition(
        8
    )
    assert DatedSnapshots(str(tmp_path), columns).write(df, source=df) == 100
    assert len(list(tmp_path.rglob("*.csv"))) == 2


def parsed(spark, bodies):
    responses_df = make_df(spark, list(enumerate(bodies)), id="int", body="string")
    return explode_json_records(
        responses_df, "body", {"n": "bigint", "x": "double", "s": "string"}
    )


def test_json_body_must_be_single_valid_array_of_objects(spark):
    # Synthetic payloads, all intentionally invalid.
    bodies = [
        '[{"N":1},{"N":',
        '[{"N":1}] x',
        "[{}][]",
        "[{}],[{}]",
        "[{}]]",
        '[{}],"a":1',
        "[{},]",
    ]
    bodies += [
        '{"N":1}',
        "[{},3]",
        "[{},null]",
        "[[{}]]",
        "null",
        "",
        " ",
        None,
        "[{'N':1}]",
    ]
    bodies += [
        '[{"X":NaN}]',
        '[{"N":01}]',
        '[{"S":"a\nb"}]',
        '[{"S":"a\n}]',
        '[{"N":tru}]',
    ]
    bodies += [
        '[{"N":1}]],"x":[1',
        "[{}],[{}]]}",
        '[{"N":"a"},{"other":tru}]',
        '[{"S":"',
    ]
    result_df = parsed(spark, bodies).select("id", "readable", "body", "position")
    assert collect_sorted_tuples(result_df) == [
        (n, False, body, None) for n, body in enumerate(bodies)
    ]


def test_json_type_mismatch_nulls_only_affected_field(spark):
    body = """ [ {"S": "\\u0141\\n", "N": 7.0, "X": 1e2, "other": {"N": 5}},
                 {"N": 7.5, "X": "1", "S": ""}, {"N": [1], "X": true, "s": "lower case"},
                 {"N": 1e300, "X": "NaN", "S": null} ] """
    result_df = (
        parsed(spark, [body, "[]"]).filter("readable").select("position", "n", "x", "s")
    )
    nulls = (None, None, None)
    assert collect_sorted_tuples(result_df) == [
        (None, *nulls),
        (1, 7, 100, "Ł\n"),
        (2, None, None, ""),
        (3, *nulls),
        (4, *nulls),
    ]


def test_json_duplicate_keys_with_type_mismatch_preserve_valid_fields(spark):
    body = '[{"S":"a","other":1,"other":2,"X":"n/a"},{"S":"first","S":"good"}]'
    assert collect_sorted_tuples(parsed(spark, [body]).select("s", "x")) == [
        ("a", None),
        ("good", None),
    ]


def test_json_integers_parse_without_precision_loss(spark):
    cases = {
        **{str(n): n for n in (2**53 + 1, 2**63 - 1, -(2**63), 10**15 - 1)},
        **dict.fromkeys([str(2**63), str(-(2**63) - 1), "1" + "0" * 50, "1e999999999"]),
        **dict.fromkeys(
            ["1998.00000000000001", f"7.{'0' * 60}1", "1e-400", "0.5", '"1998"']
        ),
        **{"9007199254740993.0": 2**53 + 1, "9.007199254740993e15": 2**53 + 1},
        **{
            f"7.{'0' * 60}": 7,
            "700E-2": 7,
            "1.23e18": 123 * 10**16,
            "-0.0": 0,
            "0e99": 0,
        },
    }
    single_record_df = parsed(spark, [f'[{{"N":{text}}}]' for text in cases])
    assert collect_sorted_tuples(single_record_df.select("id", "n")) == list(
        enumerate(cases.values())
    )
    multi_record_df = parsed(
        spark, ["[" + ",".join(f'{{"N":{text},"X":[]}}' for text in cases) + "]"]
    )
    assert collect_sorted_tuples(multi_record_df.select("position", "n")) == list(
        enumerate(cases.values(), 1)
    )


def test_read_json_records_parses_each_file_as_one_document(spark, tmp_path):
    (tmp_path / "a.json").write_text('[{"N": 1},\n {"N": 2}]')
    # Synthetic payload, intentionally truncated.
    (tmp_path / "cut.json").write_text('[{"N": 3},')
    result_df = read_json_records(spark, str(tmp_path), {"n": "bigint"})
    assert collect_sorted_tuples(result_df.select("readable", "n")) == [
        (False, None),
        (True, 1),
        (True, 2),
    ]


def test_read_html_pages_parses_search_term_and_page_from_filename(spark, tmp_path):
    pages = [(7, "c++ dev_2", 10, "\ufeff<p>a\r\nb\n"), (8, "inżynier ml", 1, "ż🛫")]
    for search_id, search_term, page, html in pages:
        (tmp_path / str(search_id)).mkdir()
        (tmp_path / str(search_id) / f"{search_term}_{page}.html").write_bytes(
            html.encode()
        )
    (tmp_path / "7" / "index.html").write_text("not a result page")
    (tmp_path / "7" / "notes_1.txt").write_text("not a page")
    assert collect_sorted_tuples(read_html_pages(spark, str(tmp_path))) == pages


@pytest.mark.parametrize("batch_size, split", [(1000, None), (7, ("id", 100, 200))])
def test_jdbc_append_matches_columns_by_name(spark, batch_size, split):
    df = make_df(spark, TEXTS, id="bigint", text="string")
    table = JdbcTable(create_in_memory_database(spark), "texts", batch_size=batch_size)
    table.append(df.limit(3))
    table.recreate_like(df)
    table.append(df.filter("id < 50"))
    table.append(df.filter("id >= 50").select("text", "id"))
    assert collect_sorted_tuples(table.read(spark, split)) == TEXTS


def test_catalog_table_can_be_attached_to_new_namespace(spark, tmp_path):
    location = str(tmp_path / "the team's tables")
    columns = {"year": "bigint", "name": "string"}
    first = Namespace(spark, folders.make_unique_name("first"), location)
    first.replace("t", make_df(spark, [(1999, "gone")], **columns), ["year"])
    first.recreate("t", columns, ["year"])
    first.append("t", make_df(spark, [(2019, "a"), (None, "b")], **columns))
    second = Namespace(spark, folders.make_unique_name("second"), location)
    second.attach("t", columns, ["year"])
    second.publish_view("v", f"SELECT year, name FROM {second.qualified('t')}")
    assert collect_sorted_tuples(second.read("v")) == [(None, "b"), (2019, "a")]


def test_catalog_resolves_relative_path_against_working_directory(spark, tmp_path):
    relative_path = os.path.relpath(
        tmp_path, urlparse(folders.to_absolute_uri(spark, ".")).path
    )
    Namespace(spark, folders.make_unique_name("relative"), relative_path).replace(
        "t", spark.range(3)
    )
    assert spark.read.parquet(str(tmp_path / "t")).count() == 3


def test_catalog_rejects_write_to_table_at_different_location(spark, tmp_path):
    name = folders.make_unique_name("reused")
    first, second = (
        Namespace(spark, name, str(tmp_path / folder)) for folder in ("a b%", "c")
    )
    for day in (MONDAY, TUESDAY):
        first.replace_date(
            "t", make_df(spark, [(1, day)], n="int", day="date"), "day", day
        )
    with pytest.raises(ValueError, match="lies in"):
        second.replace_date("t", first.read("t").limit(1), "day", WEDNESDAY)
    assert collect_sorted_tuples(first.read("t")) == [(1, MONDAY), (1, TUESDAY)]


def test_versioned_commit_overwrites_only_affected_partitions(spark, tmp_path):
    tables = VersionedTables(spark, str(tmp_path))
    for rows in ([], [(1, "old"), (2, "kept")], [(1, "new"), (3, "added")]):
        tables.commit(t=make_df(spark, rows, part="int", text="string"))
    assert collect_sorted_tuples(tables.read("t")) == [("added",), ("kept",), ("new",)]
    assert collect_sorted_tuples(tables.read("t", parts=[2, 9])) == [("kept",)]
    assert collect_sorted_tuples(tables.read("t", parts=[])) == []


def test_read_table_supports_catalog_and_jdbc_sources(spark, tmp_path):
    rows = [(1, 1999, "N1", 50.0), (70, None, None, None)]
    aircraft_df = make_df(spark, rows, **AIRCRAFT)
    name = folders.make_unique_name("input")
    url = create_in_memory_database(spark)
    Namespace(spark, name, str(tmp_path)).replace(
        "aircraft", aircraft_df, ["manufacture_year"]
    )
    JdbcTable(url, "aircraft").append(aircraft_df)
    for source in (f"catalog:{name}", url):
        assert collect_sorted_tuples(read_table(spark, source, "aircraft")) == rows


def test_versioned_commit_is_atomic(spark, tmp_path):
    tables = VersionedTables(spark, str(tmp_path / "tables"))
    assert tables.current_version() == 0
    tables.commit(a=spark.range(1), b=spark.range(1))
    with pytest.raises(Exception, match="stopped"):
        tables.commit(
            a=spark.range(2),
            b=spark.range(1).selectExpr("id + int(raise_error('stopped')) AS id"),
        )
    assert (tables.current_version(), tables.read("a").count()) == (1, 1)
    tables.commit(a=spark.range(3), b=spark.range(3))
    assert (tables.current_version(), tables.read("a").count()) == (2, 3)


def test_register_views_makes_tables_queryable_by_name(spark, tmp_path):
    register_views(spark, write_tables(tmp_path, salaries=[(1, 100, MONDAY, TUESDAY)]))
    salaries_df = spark.sql(
        "SELECT salary FROM salaries WHERE to_date > :day", args={"day": MONDAY}
    )
    assert collect_sorted_tuples(salaries_df) == [(100,)]
    assert not spark.catalog.tableExists("loan")


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_local_defaults_are_rejected_on_cluster():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(sparkContext=mock_context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_shared_folder(cluster_session)
    with pytest.raises(ValueError, match="cluster"):
        create_in_memory_database(cluster_session)
