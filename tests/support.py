"""Helpers for building small tables and comparing results."""

import datetime
import os
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardloom.sources.schemas import TABLE_SCHEMAS
from cardloom.sources.tables import Tables

# The ten print variants, mapped from key to label in column order.
VARIANTS = {
    "1stEdition": "1st Ed",
    "1stEditionHolofoil": "1st Ed Holo",
    "unlimited": "Unlimited",
    "unlimitedHolofoil": "Unl. Holo",
    "normal": "Regular",
    "holofoil": "Holo",
    "reverseHolofoil": "Reverse",
    "cosmosHolofoil": "Cosmos",
    "nonHoloDeck": "Non-Holo",
    "stampedPromo": "Stamped",
}
VARIANT_ROWS = [
    {"variant_key": key, "variant_label": label, "variant_rank": rank}
    for rank, (key, label) in enumerate(VARIANTS.items(), 1)
]


def sample_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def day(offset: float) -> datetime.datetime:
    return datetime.datetime(2025, 1, 1, tzinfo=datetime.UTC) + datetime.timedelta(
        days=offset
    )


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Missing fields default to null."""
    return pa.Table.from_pylist(
        list(rows), schema=to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    )


def make_df(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def append_parquet_file(
    data_dir: Path | str, name: str, rows: Iterable[Mapping]
) -> None:
    """Append rows to an input table as a new Parquet file."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet",
    )


def make_tables(
    spark: SparkSession, data_dir: Path, **tables: Iterable[Mapping]
) -> Tables:
    """Write the input tables. If omitted, ``variant_dim`` defaults to ``VARIANT_ROWS`` and other tables are empty."""
    for name in TABLE_SCHEMAS:
        append_parquet_file(
            data_dir,
            name,
            tables.get(name, VARIANT_ROWS if name == "variant_dim" else []),
        )
    return Tables(spark, str(data_dir))


def make_raw_card(
    number: str = "1",
    name: str = "Zibbet",
    set_id: str | None = "a1",
    prices=("normal",),
    **fields,
) -> dict:
    """Build a dump or catalog card. ``set_name``, ``series`` and ``release_date`` populate the ``card_set`` struct."""
    card_set = {
        "id": set_id,
        "name": fields.pop("set_name", f"Set {set_id}"),
        "series": fields.pop("series", "Lantern"),
        "release_date": fields.pop("release_date", "2001/02/03"),
    }
    market = None if prices is None else {"prices": [(key, "{}") for key in prices]}
    return {
        "number": number,
        "name": name,
        "card_set": card_set,
        "market": market,
        **fields,
    }


def dump(theme_id: str, *cards: dict) -> list[dict]:
    return [
        {"theme_id": theme_id, "src_pos": position, **card}
        for position, card in enumerate(cards, 1)
    ]


def make_script_lines(theme_id: str, text: str) -> list[dict]:
    return [
        {"theme_id": theme_id, "line_no": number, "line": line}
        for number, line in enumerate(text.split("\n"), 1)
    ]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(sql))


def to_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first for deterministic comparison."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    rows = zip(
        *(
            column.to_pylist()
            for column in (table.select(columns) if columns else table).columns
        )
    )
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    actual_counts = Counter(to_sorted_tuples(actual))
    expected_counts = Counter(to_sorted_tuples(expected))
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}; {len(missing)} missing: {missing[:3]}"


@contextmanager
def run_ahead(request, test: Callable, compute: Callable) -> Iterator[Callable]:
    """Submit ``compute`` for each selected parametrized case, and yield a function that blocks on a case's result.

    Small Spark jobs leave most cores idle, so running them concurrently saves minutes.
    """
    cases = [
        item.callspec.params for item in request.session.items if item.function is test
    ]
    pool = ThreadPoolExecutor(5)
    futures = {frozenset(case.items()): pool.submit(compute, **case) for case in cases}
    try:
        yield lambda **case: futures[frozenset(case.items())].result()
    finally:
        pool.shutdown(cancel_futures=True)


def clone_session(spark: SparkSession, overrides: Mapping[str, object]) -> SparkSession:
    """Create a session that inherits the configuration of ``spark`` and applies ``overrides``."""
    session = spark.newSession()
    inherited = spark.conf.getAll.items() - session.conf.getAll.items()
    for name, value in [*inherited, *overrides.items()]:
        session.conf.set(name, str(value))
    return session


def mounted(spark: SparkSession, local_dir: Path) -> tuple[SparkSession, str]:
    """Mount a directory via ViewFS. Return a session and a URI that only Hadoop can open, using that session's config."""
    mount_table = uuid.uuid4().hex
    session = clone_session(
        spark, {f"fs.viewfs.mounttable.{mount_table}.link./mount": local_dir.as_uri()}
    )
    return session, f"viewfs://{mount_table}/mount"


def read_theme_file(base_dir: Path, theme_id: str) -> bytes:
    """Return the bytes of the single file in a theme's partition."""
    (file,) = (base_dir / f"theme_id={theme_id}").iterdir()
    return file.read_bytes()
