"""Tests for the overwrite and upsert behavior of table sinks."""

from pathlib import Path

import pytest
from py4j.protocol import CALL_COMMAND_NAME, Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from gridtally import storage
from gridtally.sinks.keyed import KeyedTable
from gridtally.sinks.partitioned import PartitionedTable
from tests.builders import list_parquet_files
from tests.comparing import assert_same_rows

SCHEMA = "folder string, item string, value int"


@pytest.fixture
def rows(frames):
    return lambda *values: frames.rows(SCHEMA, values)


@pytest.fixture
def partitioned(spark, tmp_path):
    return PartitionedTable(spark, str(tmp_path / "table"), SCHEMA, ["folder"])


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path / "keyed"), SCHEMA, ["folder", "item"], compact_after=2
    )


def inject_task_failure(df):
    return df.repartition(2).withColumn("value", raise_error(col("item")).cast("int"))


def test_tables_are_empty_before_the_first_write(partitioned, keyed):
    for table in (partitioned, keyed):
        assert table.read().columns == ["folder", "item", "value"]
        assert table.read().isEmpty()


def test_partition_values_round_trip_unchanged(partitioned, rows):
    records = [
        (partition, "x", 1)
        for partition in ["007", "7", "2024-01-01", "", " ñ/=%", "TxF", "txf"]
    ]
    partitioned.replace(rows(*records))
    assert_same_rows(partitioned.read(), records)


def test_replace_leaves_other_partitions_untouched(partitioned, rows):
    partitioned.replace(rows(("a", "x", 1), ("a", "y", 2), ("b", "x", 3)))
    files_before = list_parquet_files(f"{partitioned.path}/folder=b")
    partitioned.replace(rows(("a", "z", 4)))
    assert_same_rows(partitioned.read(), [("a", "z", 4), ("b", "x", 3)])
    assert list_parquet_files(f"{partitioned.path}/folder=b") == files_before


def test_replace_clears_in_scope_partitions_without_new_rows(partitioned, rows):
    partitioned.replace(rows(("a", "x", 1), ("b", "x", 2), ("", "x", 3)))
    scope_df = rows(("a", "x", 1), ("", "x", 3), ("new", "x", 4)).select("folder")
    partitioned.replace(rows(), scope_df)
    assert_same_rows(partitioned.read(), [("b", "x", 2)])


def test_file_listing_avoids_a_py4j_call_per_partition(
    spark, partitioned, rows, monkeypatch
):
    partitions = [str(i) for i in range(1_200)]
    for partition in [*partitions, "a,b}", "axb}"]:
        Path(partitioned.path, f"folder={partition}").mkdir(parents=True)
        Path(partitioned.path, f"folder={partition}", f"file-{partition}").touch()
    selected_partitions = [*partitions, "a,b}"]
    scoped_table = partitioned.within(
        rows(*((partition, "x", 1) for partition in [*selected_partitions, "absent"]))
    )

    client = spark.sparkContext._gateway._gateway_client
    calls = []
    original_send_command = client.send_command

    def spy_send_command(command, *args, **kwargs):
        calls.append(command.startswith(CALL_COMMAND_NAME))
        return original_send_command(command, *args, **kwargs)

    monkeypatch.setattr(client, "send_command", spy_send_command)
    assert scoped_table._file_names() == {
        f"folder={partition}": {f"file-{partition}"}
        for partition in selected_partitions
    }
    assert 0 < sum(calls) < 100


def test_external_readers_see_no_rows_in_cleared_partitions(spark, partitioned, rows):
    partitions = [
        "",
        "ñ 😀",
        *(f"a{chr(code)}b" for code in range(1, 128) if not chr(code).isalnum()),
    ]
    initial_df = rows(*((partition, "x", 1) for partition in partitions))
    partitioned.replace(initial_df.union(rows(("other", "x", 2))))
    assert_same_rows(partitioned.within(initial_df).read(), initial_df)
    assert partitioned.replace(rows(), initial_df.select("folder")).read().isEmpty()
    assert_same_rows(spark.read.parquet(partitioned.path), [("x", 2, "other")])
    new_df = rows(("a/b", "y", 3))
    assert_same_rows(
        partitioned.replace(new_df, initial_df.select("folder")).read(), new_df
    )


def test_rerun_does_not_list_other_partitions(partitioned, rows):
    partitioned.replace(rows(("a", "x", 1), ("a", "y", 2)))
    # Spark's partition discovery would fail if it listed this deliberately invalid directory.
    invalid_dir = Path(partitioned.path, "folder=b/level=2")
    invalid_dir.mkdir(parents=True)
    (invalid_dir / "part.parquet").write_text("not Parquet")
    new_df = rows(("a", "y", 3))
    scoped_table = partitioned.replace(new_df, new_df.select("folder", "item"))
    assert_same_rows(scoped_table.read(), [("a", "x", 1), ("a", "y", 3)])


def test_large_partition_is_written_by_multiple_tasks(spark, partitioned, settings):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"})
    large_df = spark.range(0, 100_000, 1, 8).selectExpr(
        "'a' folder", "string(id) item", "1 value"
    )
    partitioned.replace(large_df)
    assert len(list_parquet_files(partitioned.path)) > 4


def test_failed_write_preserves_existing_rows(partitioned, keyed, rows):
    existing_df = rows(("a", "x", 1))
    failing_df = inject_task_failure(rows(("a", "x", 2)))
    partitioned.replace(existing_df)
    keyed.upsert(existing_df, 0)
    with pytest.raises((PySparkException, Py4JJavaError)):
        partitioned.replace(failing_df)
    with pytest.raises((PySparkException, Py4JJavaError)):
        keyed.upsert(failing_df, 1)
    assert_same_rows(partitioned.read(), existing_df)
    assert_same_rows(keyed.read(), existing_df)
    assert keyed.next_number() == 1


def test_upserts_update_and_insert_across_compaction(keyed, rows):
    keyed.upsert(rows(("a", "x", 1), ("a", None, 2), ("b", "x", 3)), 0)
    keyed.upsert(rows(("a", "x", None)), 1)
    keyed.upsert(rows(("a", None, 4)), 2)
    keyed.upsert(rows(("c", "x", 5)), 3)
    assert_same_rows(
        keyed.read(), [("a", "x", None), ("a", None, 4), ("b", "x", 3), ("c", "x", 5)]
    )
    assert_same_rows(
        keyed.read(before=2), [("a", "x", None), ("a", None, 2), ("b", "x", 3)]
    )
    assert_same_rows(keyed.written_by(2), [("a", None, 4)])
    assert len({Path(file).parent for file in keyed.read().inputFiles()}) == 2


def test_retried_upsert_replaces_previous_attempt(keyed, rows):
    keyed.upsert(rows(("a", "x", 1)), 0)
    keyed.upsert(rows(("a", "y", 2)), 0)
    assert_same_rows(keyed.read(), [("a", "y", 2)])


def test_scratch_space_cleans_up_only_its_own_files(spark):
    outside_df = storage.materialize(spark.range(3), "outside")
    with storage.scratch_space(spark):
        scratch_file = storage.materialize(spark.range(3), "inside").inputFiles()[0]
        assert storage.exists(spark, scratch_file)
    assert not storage.exists(spark, scratch_file)
    assert outside_df.count() == 3


def test_staged_data_is_partitioned_and_cleaned_up_on_exit(spark, rows):
    with storage.staged(rows(("a", "x", 1), ("b", "x", 2)), col("folder")) as staged_df:
        files = staged_df.inputFiles()
        assert {Path(file).parent.name for file in files} == {"part=a", "part=b"}
        assert_same_rows(staged_df.filter("part = 'b'"), [("b", "x", 2, "b")])
    assert not storage.exists(spark, files[0])
    with storage.staged(rows(), col("folder")) as staged_df:
        assert staged_df.filter("part = 'b'").isEmpty()
