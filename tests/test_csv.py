"""Test the CSV load jobs against Python's csv module. Malformed files are synthetic test data."""

import csv
import io
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.plans.csv_loads import append_from_csv, replace_from_csv
from skyledger.plans.quarantine import get_quarantine_table
from skyledger.queries.loads import append_by_name, csv_replace_load, csv_scan
from skyledger.schemas import INTEGER, NUMBER, RAW_HOURS, TEXT, columns
from skyledger.sources.csv_files import unpack_files
from skyledger.sources.dataset import table_path
from tests.builders import make_df, values
from tests.comparing import assert_same_rows

PARSERS = {INTEGER: int, NUMBER: float, TEXT: str}


@pytest.fixture
def folder_of(tmp_path):
    def write_csv_files(*contents: str) -> str:
        for index, content in enumerate(contents):
            (tmp_path / f"{index}.csv").write_bytes(content.encode())
        return str(tmp_path)

    return write_csv_files


def parse_field(name: str, field: str):
    return None if field in ("", "NA") else PARSERS[RAW_HOURS[name].dataType](field)


def parse_csv_records(content: str) -> list[list[str]]:
    return [record for record in csv.reader(io.StringIO(content, newline="")) if record]


@pytest.mark.parametrize(
    ("query", "folder"), [(csv_replace_load, "export"), (append_by_name, "upload")]
)
def test_csv_load_matches_python_csv_reader(spark, data_dir, query, folder):
    files = pq.read_table(
        table_path(data_dir, "csv_files"), filters=[("folder", "=", folder)]
    )
    expected_rows = []
    for content in files["content"].to_pylist():
        header, *records = parse_csv_records(content) or [[]]
        expected_rows += [
            {name: parse_field(name, field) for name, field in zip(header, record)}
            for record in records
            if set(header) <= set(RAW_HOURS.names) and len(record) <= len(header)
        ]
    expected_table = pa.Table.from_pylist(expected_rows, to_arrow_schema(RAW_HOURS))
    assert_same_rows(query(spark, data_dir).toArrow(), expected_table)


def test_scan_merges_schemas_across_files(spark, data_dir):
    actual_types = dict(csv_scan(spark, data_dir).dtypes)
    declared_types = {field.name: field.dataType.simpleString() for field in RAW_HOURS}
    assert actual_types == declared_types | {"observer_note": "string"}


def test_replace_infers_schema_across_all_files(spark, warehouse, folder_of):
    folder = folder_of(
        "\N{ZERO WIDTH NO-BREAK SPACE}n,ratio,text,time\r\n"
        '1,2," a,""b""\r\nc",2024-01-01 00:00\r\n\r\n2,NA\n3,x,too,many,fields',
        "\n\ntext,n,ratio,huge,N\n 7,4,1e3,9223372036854775808,x\nNA,5,,\n",
        "only,a,header\n",
        "n,n\n8,9\n",
        "",
    )
    target = warehouse.table("raw.weather")
    target.replace(spark.range(3))
    replace_from_csv(folder, target)
    loaded_df = target.read()
    assert values(loaded_df, "n", "ratio", "text", "time", "huge", "N_", "header") == [
        (1, 2.0, ' a,"b"\r\nc', "2024-01-01 00:00", None, None, None),
        (2, None, None, None, None, None, None),
        (4, 1000.0, " 7", None, 2.0**63, "x", None),
        (5, None, None, None, None, None, None),
        (8, None, None, None, None, None, None),
    ]
    assert [dict(loaded_df.dtypes)[name] for name in ("n", "ratio")] == [
        "bigint",
        "double",
    ]
    assert values(get_quarantine_table(target, "records").read(), "record") == [
        "3,x,too,many,fields"
    ]


def test_duplicate_empty_and_case_variant_headers_preserve_values(warehouse, folder_of):
    target = warehouse.table("raw.weather")
    replace_from_csv(folder_of("Name,t\nA,1\n", "name,t,,,t\nB,2,x,y,3\n"), target)
    assert target.schema.names == ["Name_", "name", "t", "_", "__", "t_"]
    assert values(target.read()) == [
        (None, "B", 2, "x", "y", 3),
        ("A", None, 1, None, None, None),
    ]


def test_mid_field_quotes_are_treated_as_literals(warehouse, folder_of):
    target = warehouse.table("raw.weather")
    replace_from_csv(folder_of('a,b\n5" x,7"\nx"' + "," * 50 + '"\n'), target)
    assert values(target.read()) == [('5" x', '7"')]
    assert values(get_quarantine_table(target, "records").read(), "reason") == [
        "too_many_fields"
    ]


def test_failed_read_preserves_existing_table(spark, warehouse, tmp_path):
    target = warehouse.table("raw.weather")
    target.replace(spark.range(3))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        replace_from_csv(str(tmp_path / "absent"), target)
    assert values(target.read()) == [0, 1, 2]


def test_replace_from_blank_files_produces_empty_table(warehouse, folder_of):
    target = warehouse.table("raw.weather")
    replace_from_csv(folder_of("", "\r\n"), target)
    assert target.read().columns == [] and target.read().isEmpty()


def test_append_quarantines_invalid_files_and_records(warehouse, folder_of):
    target = warehouse.table("raw.hours")
    target.create(columns(n=INTEGER, ratio=NUMBER, text=TEXT))
    valid_header_csv = 'text,n\n"",1\nx,2.0\nx, 3\nx,4,\nshort\n'
    append_from_csv(
        folder_of(valid_header_csv, "ratio\n5\nNaN\n", "n,Text\n6,x\n", "n,n\n7,7\n"),
        target,
    )
    assert values(target.read()) == [
        (None, None, "short"),
        (None, 5.0, None),
        (1, None, None),
    ]
    rejected_files_df = get_quarantine_table(target, "appended_files").read()
    assert values(rejected_files_df, "unknown_columns") == [[], ["Text"]]
    assert values(
        get_quarantine_table(target, "appended_records").read(), "record", "reason"
    ) == [
        ("NaN", "wrong_type"),
        ("x, 3", "wrong_type"),
        ("x,2.0", "wrong_type"),
        ("x,4,", "too_many_fields"),
    ]


@pytest.mark.parametrize(("split_bytes", "batch_lines"), [(300, 10_000), (2**20, 7)])
def test_load_is_independent_of_split_and_batch_size(
    warehouse, setting, folder_of, split_bytes, batch_lines
):
    rng = random.Random(1)
    buffer = io.StringIO("\n" * 400, newline="")
    buffer.seek(400)
    texts = [
        "".join(rng.choices('a,"\\# \r\né', k=rng.randint(1, 9))) for _ in range(300)
    ]
    rows = list(enumerate([*texts, "long\n" * 150, "last"]))
    multiline_header = "te\nxt" * 70
    csv.writer(buffer).writerows([["n", multiline_header], *rows])
    folder = folder_of(buffer.getvalue(), "n,b\n-1,x\r", "only,a,header")

    target = warehouse.table("raw.weather")
    with (
        setting("spark.sql.files.maxPartitionBytes", str(split_bytes)),
        setting("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_lines)),
    ):
        replace_from_csv(folder, target)
    assert set(target.schema.names) == {
        "n",
        multiline_header,
        "b",
        "only",
        "a",
        "header",
    }
    assert values(target.read(), "n", multiline_header) == [(-1, None), *rows]
    assert values(target.read().where("n < 0"), "b") == ["x"]
    assert len(target.read().inputFiles()) > 10 or split_bytes > len(buffer.getvalue())


def test_files_are_unpacked_byte_for_byte(spark, tmp_path):
    contents = {1: "a,b\r\né,2", 2: "", 3: "x\n"}
    files_df = make_df(spark, "file_id bigint, content string", list(contents.items()))
    unpack_files(files_df, tmp_path.as_uri())
    assert {
        int(file.stem): file.read_bytes().decode() for file in tmp_path.iterdir()
    } == contents


def test_files_are_unpacked_on_any_hadoop_file_system(spark, tmp_path):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.tests.link./shared", tmp_path.as_uri())
    contents = ["", "\n", "a\r\n1\r\n", "a\r\n1\r\n", "b\n2", "c\né", "d\r"]
    files_df = make_df(
        spark, "file_id bigint, content string", list(enumerate(contents))
    )
    unpack_files(files_df, "viewfs://tests/shared/files")
    written = [
        file.read_bytes().decode() for file in (tmp_path / "files").glob("[!._]*")
    ]
    assert sorted(filter(None, written)) == contents[1:] and "" in written
