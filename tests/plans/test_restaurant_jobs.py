"""All export lines in this module, including the intentionally invalid ones, are synthetic test data."""

from tallyhouse.plans import restaurant_jobs
from tallyhouse.plans.restaurant_jobs import OrderStore
from tallyhouse.reports.restaurant.queries import restaurant_daily_profit
from tallyhouse.sources.exports import QUARANTINE
from tallyhouse.sources.layouts import ALL_LAYOUTS
from tallyhouse.storage.outputs import read_output
from tests.support import (
    assert_matches_sql,
    get_data_file_mtimes,
    create_raw_lines_df,
    collect_sorted_rows,
    query_duckdb,
    stopped_before_completing,
    write_export,
)


def make_order_line(row_id: int, quantity: int | str) -> str:
    return f"{row_id};0001;01.09.2025;pizza;{quantity};1;1;1"


def test_csv_folder_load_matches_raw_table_load_and_feeds_reports(
    spark, small_data, tmp_path
):
    exports_sql = "SELECT drop_id, file_name, list(line_text ORDER BY line_no) FROM restaurant_csv GROUP BY ALL"
    for drop_id, file_name, lines in query_duckdb(small_data, exports_sql):
        path = tmp_path / "exports" / f"drop-{drop_id}" / file_name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(f"{line}\n" for line in lines).encode())

    output_dir = str(tmp_path / "out")
    with stopped_before_completing():
        restaurant_jobs.restaurant_csv_load(spark, small_data, output_dir)
    summary = restaurant_jobs.restaurant_csv_load(
        spark, str(tmp_path / "exports"), output_dir
    )
    assert_matches_sql(summary, "restaurant_csv_load", small_data)

    counts = {row.file_name: row for row in summary.collect()}
    for layout in ALL_LAYOUTS:
        stored = read_output(spark, output_dir, "restaurant_csv_load", layout.table)
        assert stored.dtypes[:-2] == [
            (name, column_type.name) for name, column_type in layout.columns.items()
        ]
        assert (
            len(set(collect_sorted_rows(stored, layout.key)))
            == counts[layout.file_name].loaded_rows
        )
    quarantine = read_output(spark, output_dir, "restaurant_csv_load", QUARANTINE)
    assert (
        quarantine.filter("reason != ''").count()
        == sum(row.rejected_lines for row in counts.values())
        > 0
    )
    assert_matches_sql(
        restaurant_daily_profit(spark, output_dir),
        "restaurant_daily_profit",
        small_data,
    )


def test_stock_run_overwrites_reorder_list(spark, tmp_path):
    first_drop = {
        "orders.csv": [make_order_line(1, 8), make_order_line(2, "many")],
        "item.csv": ["pizza;P;Pizza;Main;Large;12"],
        "recipe.csv": ["1;P;dough;250"],
        "ingredient.csv": ["dough;Dough;2000;g;4"],
        "inventory.csv": ["1;dough;1"],
    }

    def read_output_column(name: str, column: str) -> list[tuple]:
        return collect_sorted_rows(
            read_output(spark, str(tmp_path), "restaurant_stock_run", name), column
        )

    restaurant_jobs.write_stock_reports(
        create_raw_lines_df(spark, first_drop), str(tmp_path)
    )
    assert read_output_column("reorder_list", "ing_id") == [("dough",)]
    restaurant_jobs.write_stock_reports(
        create_raw_lines_df(spark, first_drop, {"inventory.csv": ["1;dough;2"]}),
        str(tmp_path),
    )
    assert read_output_column("reorder_list", "ing_id") == []
    assert read_output_column("stock_report", "remaining_weight") == [(2000,)]
    assert read_output_column(QUARANTINE, "reason") == [("quantity: type",)]


def test_latest_drop_takes_precedence_when_merged_out_of_order(spark, tmp_path):
    drops = [make_order_line(1, 1), make_order_line(2**40, 2)], [
        make_order_line(1, 5),
        make_order_line(2**40, "x"),
        make_order_line(-3, 3),
    ]
    raw = create_raw_lines_df(spark, *({"orders.csv": lines} for lines in drops))
    store = OrderStore(spark, str(tmp_path))
    with stopped_before_completing("/orders/"):
        store.merge(raw.filter("drop_id = 2"))
    for drop_id in (2, 1):
        store.merge(raw.filter(f"drop_id = {drop_id}"))
    assert collect_sorted_rows(store.orders.read(), "row_id", "quantity") == [
        (-3, 3),
        (1, 5),
        (2**40, 2),
    ]
    assert collect_sorted_rows(store.quarantine.read(), "drop_id", "line_no") == [
        (2, 3)
    ]


def test_drops_can_be_merged_from_separate_folders(spark, tmp_path):
    for drop_id, lines in {
        1: [make_order_line(2, 1), make_order_line(1, 1)],
        2: [make_order_line(1, 5)],
    }.items():
        input_dir = tmp_path / f"inbox-{drop_id}"
        (input_dir / f"drop-{drop_id}").mkdir(parents=True)
        (input_dir / f"drop-{drop_id}" / "orders.csv").write_text(
            "\n".join(["header", *lines])
        )
        orders = restaurant_jobs.restaurant_orders_upsert(
            spark, str(input_dir), str(tmp_path / "out")
        )
    assert collect_sorted_rows(orders, "row_id", "quantity") == [(1, 5), (2, 1)]


def test_upsert_rerun_writes_nothing_and_ids_are_stable_when_file_is_added_to_drop(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"

    def upsert() -> tuple:
        orders = restaurant_jobs.restaurant_orders_upsert(
            spark, str(input_dir), str(output_dir)
        )
        return collect_sorted_rows(orders), collect_sorted_rows(
            OrderStore(spark, str(output_dir)).quarantine.read()
        )

    write_export(
        input_dir / "drop [a]-1" / "orders.csv",
        [make_order_line(1, 1), make_order_line(2, "many")],
    )
    first_result = upsert()
    mtimes = get_data_file_mtimes(output_dir)
    assert upsert() == first_result and get_data_file_mtimes(output_dir) == mtimes

    write_export(input_dir / "drop [a]-1" / "customers.csv", ["1;Ann;Lee"])
    (input_dir / "drop [a]-1" / "orders.csv").touch()
    assert upsert() == first_result and list(map(len, first_result)) == [1, 1]
