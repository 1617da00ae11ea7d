import csv
import random
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException

from tabforge.plans.exchange.deliveries import read_catalogue_csv
from tabforge.runtime import unique_shared_path
from tabforge.sources.csv import read_csv, write_csv
from tabforge.sources.outputs import JobOutput, is_finished
from tabforge.sources.schemas import (
    CATALOGUE_SCHEMA,
    UnusableInput,
    require_key,
    require_types,
)
from tabforge.sources.tables import (
    open_first_usable,
    open_input,
    read_input,
    read_table,
)
from tests.awkward_tables import BOM, HEADER
from tests.support import (
    INF,
    NAN,
    read_csv_folder,
    collect_sorted_rows,
    settings_changed,
    table,
)

SPECIAL_CHAR_TEXT = st.none() | st.text(
    'a ,"\\\r\n\t#\0\x85' + BOM + "\N{GAME DIE}", max_size=8
)


@given(
    st.lists(st.tuples(SPECIAL_CHAR_TEXT, SPECIAL_CHAR_TEXT), min_size=60, max_size=120)
)
@example([('""', '"'), ("\r", "a\r\nb"), ("#", "\\"), (" ", 'x" '), ('"\0', "\0\n")])
@example([(None, ""), ("x" * 90_000, "null")])
def test_csv_round_trip_preserves_text(spark, texts):
    rows = [(first, index, last) for index, (first, last) in enumerate(texts)]
    df = table(spark, rows, "a string, n int, b string")
    written_df = write_csv(df, unique_shared_path(spark, "texts"))
    actual = sorted(map(tuple, written_df.collect()), key=lambda row: row[1])
    assert actual == [
        (first or None, index, last or None) for first, index, last in rows
    ]


@pytest.mark.parametrize(
    ("last_text", "is_split"), [("z", True), ("a\nb", False), ("\r", False)]
)
def test_large_csv_is_split_unless_it_has_multiline_values(
    spark, tmp_path, last_text, is_split
):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices('ab ,"\\#\N{GAME DIE}', k=n % 9)) for n in range(6_000)
    ]
    rows = [
        (text or None, n, texts[-n] or None)
        for n, text in enumerate([*texts, last_text])
    ]
    path = tmp_path / "large.csv"
    with path.open("w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file).writerows([("a", "n", "b"), *rows])
    with settings_changed(spark, {"spark.sql.files.maxPartitionBytes": "8192"}):
        explicit_schema_df = read_csv(
            spark, str(path), {"a": "string", "n": "int", "b": "string"}
        )
        for df in (explicit_schema_df, read_input(spark, str(path))):
            assert (df.rdd.getNumPartitions() > 10) == is_split
            assert sorted(map(tuple, df.collect()), key=lambda row: row[1]) == rows


@pytest.mark.parametrize(
    "text", ['a,b\n5" disk,"x\ny"\n', "a\n \nx\n\ny\n", "a,b\na,b\n\n1,2"]
)
def test_ambiguous_lines_parse_as_in_multiline_mode(spark, tmp_path, text):
    path = tmp_path / "doubtful.csv"
    path.write_text(text)
    multiline_df = read_csv(spark, str(path), line_breaks=True)
    assert collect_sorted_rows(read_csv(spark, str(path))) == collect_sorted_rows(
        multiline_df
    )


def test_fixed_decimals_and_empty_fields(spark, tmp_path):
    rows = [(1, 4.0), (2, 1e12), (3, 0.00004), (4, NAN), (5, INF), (6, None)]
    write_csv(
        table(spark, rows, "id int, x double", 1), str(tmp_path / "t.csv"), decimals=4
    )
    (part_file,) = tmp_path.glob("t.csv/part-*")
    lines = sorted(part_file.read_text().splitlines())
    assert lines == [
        "1,4.0000",
        "2,1000000000000.0000",
        "3,0.0000",
        "4,",
        "5,",
        "6,",
        "id,x",
    ]


def test_rerun_overwrites_only_target_table(spark, tmp_path):
    output = JobOutput(spark, str(tmp_path))
    (tmp_path / "notes.txt").write_text("keep")
    assert not is_finished(spark, output.path("t.csv"))
    output.csv("t", spark.range(0, 100, numPartitions=4))
    output.csv("t", spark.range(2))
    with pytest.raises(AnalysisException, match="already exists"):
        write_csv(spark.range(3), str(tmp_path))
    assert is_finished(spark, output.path("t.csv"))
    assert sorted(read_csv_folder(tmp_path / "t.csv")["id"]) == [0, 1]
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_csv_with_bom_and_crlf_loads_into_catalogue_schema(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_bytes(f'{BOM}{HEADER}\r\n1,"A, ""B""",1-2-2019,,Puzzle\r\n'.encode())
    listings_df = read_input(spark, str(path), CATALOGUE_SCHEMA)
    assert dict(listings_df.dtypes) == CATALOGUE_SCHEMA
    assert collect_sorted_rows(listings_df) == [
        (1, 'A, "B"', "1-2-2019", None, "Puzzle")
    ]


def test_csv_types_are_inferred_without_a_schema(spark, tmp_path):
    path = tmp_path / "numbers.csv"
    path.write_text("id,score,name\n1,0.5,a\n2,,b\n")
    dtypes = dict(read_input(spark, str(path)).dtypes)
    assert dtypes == {"id": "int", "score": "double", "name": "string"}


def test_invalid_input_falls_back_to_next_candidate(spark, tmp_path, tiny_dir):
    # Synthetic test files, deliberately corrupted.
    invalid_files = {
        "broken.parquet": ("not parquet", "malformed"),
        "blank.csv": ("", "malformed"),
        "header_only.csv": (f"{HEADER}\n", "no rows"),
        "short_record.csv": (f"{HEADER}\n1,a\n", "malformed"),
        "fractional.csv": (
            f"{HEADER}\n1,a,,,\n0.5,b,,,\n",
            r"serial_no \(1 not bigint",
        ),
        "keyless.csv": (f"{HEADER}\n,a,,,\n", "serial_no holds a null"),
    }
    for name, (content, _) in invalid_files.items():
        (tmp_path / name).write_text(content)
    reasons = {
        str(tmp_path / name): reason for name, (_, reason) in invalid_files.items()
    }
    reasons[str(tmp_path / "absent.csv")] = "absent"
    reasons[f"{tiny_dir}/game_ratings.parquet"] = "missing columns: serial_no, game"
    open_validated = partial(
        open_first_usable, spark, check=partial(require_key, key="serial_no")
    )
    expected = "\n".join(f"{path}: .*{reason}.*" for path, reason in reasons.items())
    with pytest.raises(UnusableInput, match=expected), open_validated(
        list(reasons), CATALOGUE_SCHEMA
    ):
        pass
    with open_validated(
        [*reasons, f"{tiny_dir}/giveaways.parquet"], CATALOGUE_SCHEMA
    ) as listings_df:
        assert collect_sorted_rows(listings_df) == collect_sorted_rows(
            read_table(spark, tiny_dir, "giveaways")
        )


def test_storage_error_does_not_fall_back_to_older_input(spark, tiny_dir):
    paths = ["unreachable:///giveaways.parquet", f"{tiny_dir}/giveaways.parquet"]
    with pytest.raises(Py4JJavaError, match="unreachable"), open_first_usable(
        spark, paths
    ):
        pass


def test_require_types_rejects_fractional_values_in_integer_columns(spark):
    df = table(spark, [(1.0, 1.5), (None, 2.0)], "a double, b double")
    with pytest.raises(UnusableInput, match=r"values in b \(1 not int\)$"):
        require_types(df, {"a": "bigint", "b": "int"})


def test_open_input_stages_csv_as_parquet_and_cleans_up(spark, tmp_path):
    (tmp_path / "export.csv").write_text(f"{HEADER}\n1,a,,,\n")
    with open_input(
        spark, str(tmp_path / "export.csv"), CATALOGUE_SCHEMA
    ) as listings_df:
        (staged_path,) = (
            Path(urlparse(file).path) for file in listings_df.inputFiles()
        )
        assert staged_path.suffix == ".parquet" and collect_sorted_rows(
            listings_df
        ) == [(1, "a", None, None, None)]
    assert not staged_path.parent.exists() and (tmp_path / "export.csv").exists()
