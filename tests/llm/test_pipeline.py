import random
from contextlib import ExitStack
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cardloom.llm import queries, queries_sql
from cardloom.llm.scratch import ScratchSpace
from cardloom.workspace import staged
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    apply_random_edits,
    random_text,
)
from tests.support import assert_same_rows, sample_dir, to_sorted_tuples


def write_labels(session, data_dir, rows) -> str:
    session.createDataFrame(rows, "doc_id long, quality int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(session, tmp_path):
    rng = random.Random(1)
    texts = {doc_id: random_text(rng, 300) for doc_id in range(40)}
    # Synthetic low-quality documents.
    texts |= {
        doc_id: random_text(rng, 300).replace(" ", "!! ").upper()
        for doc_id in range(100, 120)
    }
    data_dir = write_labels(
        session, tmp_path, [(doc_id, int(doc_id < 100)) for doc_id in texts]
    )
    unique_line = random_text(rng, 200)
    passage = random_text(rng, 51)
    contexts = [random_text(rng, 150) for _ in range(2)]
    texts |= {
        50: texts[0],
        51: f"{apply_random_edits(rng, texts[1], 2)}\n{unique_line}",
        52: "\n".join(
            " ".join(texts[2].split()[start : start + 150]) for start in (0, 150)
        ),
        53: f"{contexts[0]}1{passage}",
        54: f"{passage}2{contexts[1]}",
        55: "\n".join(random_text(rng, 8_000) for _ in range(3)),
        None: random_text(rng, 300),
    }
    docs = documents(session, [*texts.items(), (3, texts[3])]).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    schema, outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = staged(stage(session, docs, data_dir))
        assert docs.dtypes == schema
        outputs.append(dict(to_sorted_tuples(docs, "doc_id", "text")))

    assert outputs[0] == {
        doc_id: text for doc_id, text in texts.items() if doc_id not in range(100, 120)
    }
    assert outputs[1] == {
        doc_id: text for doc_id, text in outputs[0].items() if doc_id != 50
    } | {51: unique_line}
    assert outputs[2] == {
        doc_id: text for doc_id, text in outputs[1].items() if doc_id != 52
    }
    assert outputs[3] == outputs[2] | {53: f"{contexts[0]}1", 54: f"2{contexts[1]}"}
    assert to_sorted_tuples(docs, "n_chars", *CONFLICTING_COLUMN_NAMES) == sorted(
        (len(text), *["own"] * len(CONFLICTING_COLUMN_NAMES))
        for text in outputs[3].values()
    )
    assert {
        doc_id
        for doc_id, in to_sorted_tuples(
            corpus_pipeline.pack_sequences(session, docs, data_dir), "doc_id"
        )
    } == set(outputs[3])


def test_pipeline_keeps_null_and_blank_texts_without_labels(session, tmp_path):
    documents(session, enumerate([None, None, "", "", " \n"])).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    packed_df = corpus_pipeline.run(session, write_labels(session, tmp_path, []))
    assert to_sorted_tuples(packed_df, "doc_id", "sequence_id") == [
        (doc_id, 0) for doc_id in range(5)
    ]


def test_pipeline_returns_no_rows_for_empty_input(session, tmp_path):
    documents(session, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(
        session, write_labels(session, tmp_path, [(1, 1)])
    ).isEmpty()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.jaccard_join, queries_sql.JACCARD_COMPONENTS),
        (queries.exact_search, queries_sql.LARGEST_INTEGER_PRODUCTS),
    ],
    ids=["jaccard_join", "exact_search"],
)
def test_query_matches_sql(session, query, sql):
    data_dir = sample_dir("sf0.01")
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        assert_same_rows(query(session, data_dir), pa.table(connection.sql(sql)))


def test_classifier_is_accurate_on_held_out_labels(spark):
    data_dir = sample_dir("sf0.1")
    predictions_df = (
        queries.quality_classifier(spark, data_dir)
        .filter("held_out")
        .join(queries.read_table(spark, data_dir, "labels"), "doc_id")
    )
    recall_df = predictions_df.groupBy("quality").agg(
        F.avg((F.col("predicted") == F.col("quality")).cast("int"))
    )
    recall_by_class = dict(to_sorted_tuples(recall_df))
    assert recall_by_class[0] >= 0.97 and recall_by_class[1] >= 0.97


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_approximate_search_reaches_90_percent_recall_on_sample_data(spark, scale):
    data_dir = sample_dir(scale)
    ids, vectors = map(
        np.array,
        zip(
            *to_sorted_tuples(
                queries.read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
            )
        ),
    )
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    query_indices = np.flatnonzero(ids % 20 == 0)
    expected = {
        (ids[query], neighbor)
        for query in query_indices
        for neighbor in ids[np.argsort(-scores[query])[:20]]
    }
    actual = set(
        to_sorted_tuples(
            queries.approximate_search(spark, data_dir), "query_id", "vec_id"
        )
    )
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_overlapping_scratch_spaces_restore_session_config(session):
    original_conf = session.conf.getAll
    first = ExitStack()
    second = ExitStack()
    for stack in (first, second):
        stack.enter_context(ScratchSpace(session))
    scratch_conf = session.conf.getAll
    first.close()
    assert session.conf.getAll == scratch_conf
    second.close()
    assert (
        session.conf.getAll != scratch_conf
        and original_conf.items() <= session.conf.getAll.items()
    )


def test_context_exit_deletes_scratch_tables_and_keeps_staged_tables(session):
    with pytest.raises(ZeroDivisionError), ScratchSpace(session) as scratch:
        scratch_df = scratch.table(session.range(3))
        staged_df = staged(scratch_df)
        scratch_file = Path(scratch_df.inputFiles()[0].removeprefix("file://"))
        assert scratch_file.exists()
        raise ZeroDivisionError
    assert not scratch_file.exists() and staged_df.count() == 3
