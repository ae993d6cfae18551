"""Tests for failure recovery and reruns of batch jobs."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cardloom.functions.text import join_with_commas
from cardloom.plans import catalog, kits
from cardloom.queries import catalog_sql, orders_sql, variants_sql
from cardloom.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    day,
    dump,
    make_tables,
    make_raw_card,
    run_sql,
    read_theme_file,
    to_sorted_tuples,
)


def get_part_file_mtimes(directory) -> dict:
    return {path: path.stat().st_mtime_ns for path in directory.rglob("part-*")}


def test_kit_build_skips_completed_stages_and_reruns_partial_stage(
    spark, awkward_dir, tmp_path, monkeypatch
):
    tables = Tables(spark, awkward_dir)

    def fail_after_partial_write(*args):
        (tmp_path / "orders/lists/theme_id=hot").mkdir(parents=True)
        (tmp_path / "orders/lists/theme_id=hot/order.txt").write_text("1 Ox")
        raise OSError("stopped")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(kits, "write_order_files", fail_after_partial_write)
        kits.build_collector_kits(tables, str(tmp_path))
    assert not (tmp_path / "manifest").exists()
    completed_mtimes = get_part_file_mtimes(
        tmp_path / "checklists"
    ) | get_part_file_mtimes(tmp_path / "binders")

    manifest_df = kits.build_collector_kits(tables, str(tmp_path))

    assert_same_rows(manifest_df, run_sql(awkward_dir, orders_sql.BUILD_COLLECTOR_KITS))
    assert (
        get_part_file_mtimes(tmp_path / "checklists")
        | get_part_file_mtimes(tmp_path / "binders")
        == completed_mtimes
    )
    lines_df = spark.read.parquet(str(tmp_path / "orders/lines")).filter(
        "theme_id = 'hot'"
    )
    sorted_lines = [
        line
        for *_, line in to_sorted_tuples(
            lines_df, "set_rank", "card_rank", "order_line"
        )
    ]
    assert [row.order_line for row in lines_df.collect()] == sorted_lines
    assert (
        read_theme_file(tmp_path / "orders/lists", "hot")
        == "".join(f"{line}\r\n" for line in sorted_lines).encode()
    )


def test_kit_order_list_stays_sorted_with_many_sets(skewed_spark, tmp_path):
    cards = [make_raw_card(set_id=f"s{number:03d}") for number in reversed(range(600))]
    tables = make_tables(skewed_spark, tmp_path / "in", dump_cards=dump("long", *cards))
    kits.build_collector_kits(tables, str(tmp_path))

    expected = [f"1 Zibbet [??s{number:03d}] 1" for number in range(600)]
    stored = pq.read_table(sorted(map(str, tmp_path.glob("orders/lines/part-*"))))
    assert stored["order_line"].to_pylist() == expected and stored[
        "order_no"
    ].to_pylist() == list(range(1, 601))
    assert read_theme_file(tmp_path / "orders/lists", "long").decode().split(
        "\r\n"
    ) == [*expected, ""]


def test_failed_upsert_leaves_table_readable_and_resumes_unmerged_batches(
    spark, awkward_dir, tmp_path
):
    records_df = Tables(spark, awkward_dir)["catalog_cards"]
    newer_df = records_df.filter(F.col("fetched_at") >= day(100))
    older_df = records_df.filter(F.col("fetched_at") <= day(200))
    failing_df = older_df.withColumn(
        "name", F.raise_error(F.lit("stopped")).cast("string")
    )
    with pytest.raises(Exception, match="stopped"):
        catalog.upsert_catalog(
            spark, {"newer": newer_df, "older": failing_df}, str(tmp_path)
        )
    assert (
        catalog.catalog_table(spark, str(tmp_path)).read().count()
        == newer_df.select("card_id").distinct().count()
    )

    merged_df = catalog.upsert_catalog(
        spark,
        {"newer": failing_df, "older": older_df, "again": older_df},
        str(tmp_path),
    )

    assert_same_rows(merged_df, run_sql(awkward_dir, catalog_sql.UPSERT_CATALOG))


def test_incremental_refresh_matches_full_rebuild_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    tables = Tables(spark, awkward_dir)
    cutoff = day(500)
    total_rows = catalog.store_card_variants(
        tables, str(tmp_path), edited_before=cutoff
    ).count()
    initial_mtimes = get_part_file_mtimes(tmp_path)

    assert catalog.refresh_card_variants(tables, str(tmp_path)).count() > 0

    refreshed_mtimes = get_part_file_mtimes(tmp_path)
    assert initial_mtimes.items() <= refreshed_mtimes.items()
    assert (
        spark.read.parquet(
            *(str(path) for path in refreshed_mtimes.keys() - initial_mtimes.keys())
        ).count()
        < total_rows
    )
    stored_df = catalog.card_variants_table(spark, str(tmp_path)).read()
    assert_same_rows(
        stored_df.select(
            "theme_id",
            "src_pos",
            join_with_commas("variants").alias("variants"),
            "patch_count",
        ),
        run_sql(awkward_dir, variants_sql.APPLY_VARIANT_PATCHES),
    )
    assert catalog.refresh_card_variants(tables, str(tmp_path)).isEmpty()
    assert get_part_file_mtimes(tmp_path) == refreshed_mtimes


def test_refresh_handles_patch_reassignment_and_deletion(spark, tmp_path):
    def make_patched_tables(*numbers):
        patches = [
            {
                "patch_id": 1,
                "set_id": "a1",
                "number": number,
                "add_keys": ["holofoil"],
                "edited_at": day(0),
            }
            for number in numbers
        ]
        cards = dump("t", make_raw_card("1"), make_raw_card("2"))
        return make_tables(
            spark,
            tmp_path / f"in{''.join(numbers)}",
            dump_cards=cards,
            variant_patches=patches,
        )

    def refresh_and_get_changes(tables):
        return to_sorted_tuples(
            catalog.refresh_card_variants(tables, str(tmp_path)),
            "number",
            "new_variants",
        )

    catalog.store_card_variants(make_patched_tables("1"), str(tmp_path))
    assert refresh_and_get_changes(make_patched_tables("2")) == [
        ("1", ["normal"]),
        ("2", ["normal", "holofoil"]),
    ]
    assert refresh_and_get_changes(make_patched_tables()) == [("2", ["normal"])]
