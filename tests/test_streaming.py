"""Test streaming jobs with input split into three out-of-order batches, with duplicates and a simulated crash."""

import datetime
import json

import pytest

from cardloom.queries import streams_sql
from cardloom.sources.script_reader import parse_card_lines
from cardloom.streaming import box_marks, catalog_feed, dump_files, vendor_feed
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    day,
    make_tables,
    make_raw_card,
    run_ahead,
    run_sql,
    read_theme_file,
    to_sorted_tuples,
)

AS_OF = datetime.date(2026, 5, 25)
FEEDS = ("dump_files", "catalog_cards", "vendor_products", "box_marks")

JOBS = {
    "checklist_refresh": lambda t, out: dump_files.refresh_checklists(
        t.stream("dump_files"), t, out, AS_OF
    ),
    "theme_additions": lambda t, out: catalog_feed.track_theme_additions(
        t.stream("catalog_cards"), t["themes"], out
    ),
    "new_printings": lambda t, out: catalog_feed.track_printings(
        t.stream("catalog_cards", 1), t.vocabulary(), out
    ),
    "feed_quality": lambda t, out: catalog_feed.track_feed_quality(
        t.stream("catalog_cards", 1), out
    ),
    "product_matches": lambda t, out: vendor_feed.track_product_matches(
        t.stream("vendor_products"),
        parse_card_lines(t["checklist_lines"]),
        t["set_aliases"],
        out,
    ),
    "card_listings": lambda t, out: vendor_feed.confirm_listings(
        t.stream("catalog_cards"), t.stream("vendor_products"), t["set_aliases"], out
    ),
    "box_state": lambda t, out: box_marks.track_box_state(
        t.stream("box_marks", 1), out
    ),
}


def delete_last_commit(output) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits = output / "progress" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits.iterdir() if path.name.isdigit()
    )
    (commits / str(last_batch_id)).unlink()
    (commits / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture(scope="module")
def final_table(request, spark, tmp_path_factory):
    rows = generate_edge_case_tables()
    base_dir = tmp_path_factory.mktemp("streams")

    def run_in_three_batches(job: str):
        tables = make_tables(
            spark,
            base_dir / job / "in",
            **{name: rows[name] for name in rows if name not in FEEDS},
        )
        output = base_dir / job / "out"
        for batch_index in range(3):
            for feed in FEEDS:
                append_parquet_file(
                    tables.folder, feed, rows[feed][batch_index::3] + rows[feed][:5]
                )
            result = JOBS[job](tables, str(output))
            if batch_index == 1:
                delete_last_commit(output)
        return result

    with run_ahead(
        request, test_deliveries_and_restarts_do_not_matter, run_in_three_batches
    ) as wait_for:
        yield wait_for


@pytest.mark.parametrize("job", JOBS)
def test_deliveries_and_restarts_do_not_matter(final_table, awkward_dir, job):
    assert_same_rows(
        final_table(job=job),
        run_sql(awkward_dir, getattr(streams_sql, f"STREAM_{job.upper()}")),
    )


def test_only_newer_valid_file_overwrites_checklist(spark, tmp_path):
    tables = make_tables(spark, tmp_path / "in")
    output = tmp_path / "out"

    def ingest_files(*files):
        rows = [
            dict(zip(("file_id", "theme_id", "fetched_at", "body"), file))
            for file in files
        ]
        append_parquet_file(tables.folder, "dump_files", rows)
        return JOBS["checklist_refresh"](tables, str(output))

    def make_body(card_count):
        return json.dumps({"data": [{"number": "1"}] * card_count})

    ingest_files(
        (1, "kept", day(5), make_body(1)), (2, "renewed", day(5), make_body(1))
    )
    unchanged_path = output / "documents/theme_id=kept/checklist.json"
    original_mtime = unchanged_path.stat().st_mtime_ns
    state_df = ingest_files(
        (3, "kept", day(4), make_body(2)),
        (4, "kept", day(6), "<html>"),
        (5, "renewed", day(5), make_body(3)),
    )

    assert to_sorted_tuples(state_df) == [
        ("kept", 2, 1, 1, 1, 1, 1),
        ("renewed", 2, 0, 5, 3, 1, 3),
    ]
    assert unchanged_path.stat().st_mtime_ns == original_mtime
    assert (
        json.loads(read_theme_file(output / "documents", "renewed"))["totalCards"] == 3
    )
    assert to_sorted_tuples(
        spark.read.parquet(f"{output}/quarantine/*"), "file_id", "body"
    ) == [(4, "<html>")]


def test_checklist_stream_reads_prices_from_custom_field(spark, tmp_path):
    body = json.dumps(
        {"data": [{"shop": {"prices": {"holofoil": 1, "reverseHolofoil": 1}}}]}
    )
    file = {"file_id": 1, "theme_id": "t", "fetched_at": day(0), "body": body}
    tables = make_tables(spark, tmp_path / "in", dump_files=[file])
    state_df = dump_files.refresh_checklists(
        tables.stream("dump_files"), tables, str(tmp_path), AS_OF, "shop"
    )
    assert to_sorted_tuples(state_df, "printings") == [(2,)]


def test_hot_key_records_are_distributed_across_tasks(spark, tmp_path):
    tables = make_tables(
        spark,
        tmp_path / "in",
        catalog_cards=[
            {
                "record_id": record_id,
                "fetched_at": day(0),
                "card_id": "c",
                **make_raw_card(),
            }
            for record_id in range(400)
        ],
        vendor_products=[
            {
                "set_name": "Dunes",
                "product_name": "Ox",
                "number_raw": "1",
                "pulled_at": day(1),
            }
        ],
        set_aliases=[{"vendor_set_name": "Dunes", "set_id": "a1"}],
    )
    rows_per_task = [
        count
        for _, count in to_sorted_tuples(
            JOBS["card_listings"](tables, str(tmp_path))
            .groupBy("_metadata.file_name")
            .count()
        )
    ]
    assert sum(rows_per_task) == 400 and max(rows_per_task) < 200


@pytest.mark.parametrize("unwritten", ["records", "offers"])
def test_listings_recover_from_partial_write_without_state_store(
    spark, tmp_path, monkeypatch, unwritten
):
    record = {"record_id": 1, "fetched_at": day(0), "card_id": "c", **make_raw_card()}
    offer = {
        "set_name": "Dunes",
        "product_name": "Ox",
        "number_raw": "1",
        "pulled_at": day(7),
    }
    aliases = [{"vendor_set_name": "Dunes", "set_id": "a1"}]
    tables = make_tables(
        spark,
        tmp_path / "in",
        catalog_cards=[record],
        vendor_products=[offer],
        set_aliases=aliases,
    )
    original_merge = vendor_feed.MergeTable.merge

    def merge_or_fail(table, batch, rows):
        if table.path.endswith(unwritten):
            raise OSError("stopped")
        return original_merge(table, batch, rows)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(vendor_feed.MergeTable, "merge", merge_or_fail)
        JOBS["card_listings"](tables, str(tmp_path))
    append_parquet_file(
        tables.folder, "catalog_cards", [record, record | {"record_id": 2}]
    )
    append_parquet_file(
        tables.folder,
        "vendor_products",
        [offer, offer | {"pulled_at": day(-7)}, offer | {"pulled_at": day(8)}],
    )

    listings = to_sorted_tuples(
        JOBS["card_listings"](tables, str(tmp_path)), "record_id", "lag_seconds"
    )
    assert listings == [(1, -604_800), (1, 604_800), (2, -604_800), (2, 604_800)]
    assert not list(tmp_path.glob("progress/state/*"))
