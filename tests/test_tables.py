"""Tests for warehouse tables: atomic writes, idempotency labels, upserts and overwrites by date."""

from contextlib import ExitStack
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, zeroifnull

from termbook import Inputs, Warehouse
from termbook.cluster import files, scratch
from termbook.cluster.parallel import run_concurrently
from termbook.cluster.session import unless_set
from termbook.functions.dates import month_number_of
from termbook.sources.order_book import folders_added_since, make_bookmark
from tests.support.compare import collect_sorted
from tests.support.data import create_df, make_order, create_orders_df
from tests.support.faults import stop_at_write
from tests.support.plans import partitions_read

KEY_VALUE_SCHEMA = "key bigint, value bigint"
MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_df(spark, rows, KEY_VALUE_SCHEMA)


def create_range_partitioned_table(warehouse):
    """Return a key-value table partitioned by key range: 0 to 9, 10 to 19, and so on."""
    return warehouse.keyed_table(
        "pairs", KEY_VALUE_SCHEMA, ["key"], floor(zeroifnull("key") / 10)
    )


def test_failed_write_leaves_table_unchanged(warehouse, pairs):
    table = warehouse.table("pairs")
    table.replace(pairs((1, 1)))
    with stop_at_write("pairs"):
        table.replace(pairs((2, 2)))
    assert collect_sorted(table.read()) == [(1, 1)]
    table.replace(pairs((3, 3)))
    assert [Path(path).name for path in table.obsolete_paths()] == ["00000001-"]


def test_failed_write_leaves_all_partitions_unchanged(warehouse, pairs):
    table = create_range_partitioned_table(warehouse)
    table.replace(pairs((1, 1), (11, 1)))
    for write in (table.replace, table.append, table.upsert):
        with stop_at_write("pairs"):
            write(pairs((1, 3), (30, 3)), "third")
    assert collect_sorted(table.read()) == [(1, 1), (11, 1)]
    table.append(pairs((3, 3)), "third")
    assert collect_sorted(table.read()) == [(1, 1), (3, 3), (11, 1)]


def test_labeled_append_is_idempotent_after_table_rewrite(warehouse, pairs):
    table = create_range_partitioned_table(warehouse)
    label = "2025/07: late * [orders]"
    assert not table.exists() and table.read().isEmpty()
    table.append(pairs((1, 1)), label)
    table.replace(table.read())
    table.append(pairs((1, 1)), label)
    assert collect_sorted(table.read()) == [(1, 1)]
    assert [
        Path(path).match("00000001-*/part=0") for path in table.obsolete_paths()
    ] == [True]


def test_untouched_partitions_are_neither_read_nor_rewritten(warehouse, pairs):
    table = create_range_partitioned_table(warehouse)
    table.replace(pairs((1, 1), (11, 1), (12, 1), (21, 1)))
    with partitions_read("pairs") as scanned_partitions:
        table.upsert(pairs((11, 2)))
        table.add_up(pairs((12, 2)), {"value": F.sum("value")}, "more")
    assert set(scanned_partitions) == {1}
    assert [(folder.partition, folder.write_number) for folder in table.folders()] == [
        (0, 1),
        (2, 1),
        (1, 3),
    ]
    assert collect_sorted(table.read()) == [(1, 1), (11, 2), (12, 3), (21, 1)]


def test_append_uses_concurrent_file_writers_instead_of_sorting(
    spark, warehouse, pairs, monkeypatch
):
    writer_limits = []
    original_save = DataFrameWriter.save

    def save_spy(writer, *args, **options):
        writer_limits.append(int(spark.conf.get(MAX_FILE_WRITERS_KEY)))
        original_save(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "save", save_spy)
    # Interleave rows across more partitions than the per-task limit on concurrent file writers.
    table = create_range_partitioned_table(warehouse)
    df = pairs(
        *(
            (10 * partition + offset, offset)
            for offset in range(2)
            for partition in range(60)
        )
    )
    table.append(df)
    assert writer_limits == [48]
    assert collect_sorted(table.read()) == collect_sorted(df)


def test_temporary_config_persists_until_last_overlapping_context_exits(spark):
    with ExitStack() as stack:
        with unless_set(spark, {MAX_FILE_WRITERS_KEY: "3"}):
            stack.enter_context(unless_set(spark, {MAX_FILE_WRITERS_KEY: "3"}))
        assert spark.conf.get(MAX_FILE_WRITERS_KEY) == "3"
    assert spark.conf.get(MAX_FILE_WRITERS_KEY, None) is None


def test_partitioned_table_opened_by_name_reads_all_partitions(warehouse, pairs):
    create_range_partitioned_table(warehouse).append(pairs((1, 1)))
    create_range_partitioned_table(warehouse).append(pairs((11, 1)))
    table = warehouse.table("pairs")
    assert (
        collect_sorted(table.read()) == [(1, 1), (11, 1)] and not table.obsolete_paths()
    )
    with pytest.raises(ValueError, match="another job"):
        table.replace(pairs())


def test_writer_expires_only_its_own_superseded_folders(spark, warehouse, pairs):
    create_range_partitioned_table(warehouse).replace(pairs((1, 0)))
    table = create_range_partitioned_table(
        Warehouse(spark, warehouse.root, expire_own=True)
    )
    for rows in [[(1, 1), (11, 1)], [(1, 2)], [(1, 3)], [(1, 4)]]:
        table.upsert(pairs(*rows))
    remaining_paths = sorted(
        str(path.relative_to(table.path))[7:]
        for path in Path(table.path).glob("*/part=*")
    )
    assert remaining_paths == ["1-/part=0", "2-/part=1", "4-/part=0", "5-/part=0"]
    assert collect_sorted(table.read()) == [(1, 4), (11, 1)]


def test_bookmark_distinguishes_appended_from_replaced_folders(warehouse, pairs):
    table = create_range_partitioned_table(warehouse)
    table.replace(pairs((1, 1), (11, 1)))
    bookmark = make_bookmark(table.folders())
    table.append(pairs((2, 2)))
    assert collect_sorted(
        table.read_folders(folders_added_since(bookmark, table.folders()))
    ) == [(2, 2)]
    table.upsert(pairs((11, 3)))
    assert (
        folders_added_since(bookmark, table.folders())
        is folders_added_since("a delivery", table.folders())
        is None
    )


def test_reader_keeps_its_snapshot_after_overwrite(warehouse, pairs):
    table = warehouse.table("pairs")
    snapshot_df = table.replace(pairs((1, 1)))
    table.replace(snapshot_df.withColumn("value", col("value") + 1))
    assert (collect_sorted(snapshot_df), collect_sorted(table.read())) == (
        [(1, 1)],
        [(1, 2)],
    )


def test_upsert_keeps_latest_value_per_key(warehouse, pairs):
    table = create_range_partitioned_table(warehouse)
    for rows in [
        [(None, 0), (1, 0), (2, 0)],
        [(None, 1), (1, 1)],
        [(1, None), (3, 2)],
        [(3, 3)],
    ]:
        table.upsert(pairs(*rows))
    assert collect_sorted(table.read()) == [(1, None), (2, 0), (3, 3), (None, 1)]
    assert collect_sorted(table.read_keys(pairs((None, 9), (1, 9), (7, 9)))) == [
        (1, None),
        (None, 1),
    ]


def test_incremental_aggregation_is_idempotent_per_label(warehouse, pairs):
    table = create_range_partitioned_table(warehouse)
    for label, rows in [
        ("a", [(1, 1), (1, 2), (2, 5)]),
        ("b", [(1, 10), (None, 1)]),
        ("a", [(1, 1)]),
    ]:
        table.add_up(pairs(*rows), {"value": F.sum("value")}, label)
    assert collect_sorted(table.read()) == [(1, 13), (2, 5), (None, 1)]
    with pytest.raises(ValueError, match="label"):
        table.add_up(pairs(), {"value": F.sum("value")}, "")


def test_orders_table_overwrites_and_deletes_by_date(spark, warehouse):
    def build_orders(*contract_ids):
        """Create orders dated by contract ID: 21 is booked on the 2nd, 31 on the 3rd, and so on."""
        return create_orders_df(
            spark,
            [
                make_order(date(2025, 1, id_ // 10), None, contract=id_)
                for id_ in contract_ids
            ],
        )

    def get_stored_ids():
        return [
            contract_id
            for (contract_id,) in collect_sorted(orders_table.read(), "contract_id")
        ]

    orders_table = warehouse.orders
    orders_table.replace(build_orders(10, 20, 30))
    orders_table.replace_day(build_orders(21), date(2025, 1, 2))
    orders_table.replace_day(build_orders(41), date(2025, 1, 4))
    orders_table.append(build_orders(12, 22))
    assert get_stored_ids() == [10, 12, 21, 22, 30, 41]
    orders_table.replace_day(build_orders(23), date(2025, 1, 2))
    assert get_stored_ids() == [10, 12, 23, 30, 41]
    orders_table.discard_after(date(2025, 1, 2))
    orders_table.replace_day(build_orders(), date(2025, 1, 1))
    orders_table.replace_day(build_orders(34), date(2025, 1, 3))
    assert get_stored_ids() == [23, 34]


def test_overwrite_and_delete_by_date_skip_earlier_partitions(spark, warehouse):
    orders_table = warehouse.orders
    days = [date(2025, month, 15) for month in (1, 2, 3)]
    orders_table.replace(
        create_orders_df(spark, [make_order(day, None) for day in days])
    )
    with partitions_read("contract_orders") as scanned_partitions:
        orders_table.replace_day(
            create_orders_df(spark, [make_order(days[1], None, contract=7)]), days[1]
        )
        orders_table.discard_after(days[1])
    assert (
        month_number_of(days[0]) not in scanned_partitions
        and orders_table.folders()[0].write_number == 1
    )
    assert collect_sorted(orders_table.read(), "contract_id") == [(7,), (20001,)]
    assert collect_sorted(orders_table.read_batches([days[1]]), "contract_id") == [(7,)]


@pytest.mark.parametrize("name", ["..", "../outside", "/etc", ""])
def test_table_path_cannot_escape_warehouse_root(warehouse, name):
    assert Path(warehouse.path(name)).resolve().parent == Path(warehouse.root).resolve()


def test_inputs_prefer_warehouse_tables_and_apply_declared_schema(
    spark, warehouse, awkward
):
    bands_df = create_df(
        spark,
        [("note", 3, 1, 2)],
        "remark string, recap_prob bigint, min_days bigint, max_days bigint",
    )
    warehouse.table("recap_bands").replace(bands_df)
    for inputs in (
        Inputs(spark, awkward, warehouse.root),
        Inputs(spark, warehouse.root),
    ):
        assert collect_sorted(inputs.recap_bands) == [(1, 2, 3)]
        assert inputs.recap_bands.dtypes == Inputs(spark, awkward).recap_bands.dtypes


def mock_cluster_session(settings):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_scratch_path_requires_shared_storage_on_cluster():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert scratch.scratch_path(session, "steps").startswith(
        "hdfs:///shared/termbook-steps-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_path(mock_cluster_session({}), "steps")


def test_scratch_scope_deletes_only_data_materialized_within_it(spark):
    before_df = scratch.materialize(spark.range(3), "test")
    with scratch.scratch_scope(spark):
        [scoped_df] = run_concurrently(
            spark, lambda: scratch.materialize(spark.range(3), "test")
        )
        paths = scoped_df.inputFiles()
    after_df = scratch.materialize(spark.range(3), "test")
    assert paths and not any(files.exists(spark, path) for path in paths)
    assert before_df.count() == after_df.count() == 3


def test_temp_folder_helpers_never_delete_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.create_temp_folder(spark, str(tmp_path))
    with pytest.raises(FileExistsError), files.folder_for_block(spark, str(tmp_path)):
        pass
    assert tmp_path.exists()
