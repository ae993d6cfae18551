import random

from pyspark.sql import functions as F

from cardloom.llm import line_dedup, queries
from cardloom.llm.line_dedup import dedup_lines
from cardloom.llm.line_similarity import LineSimilarity
from cardloom.llm.scratch import ScratchSpace
from cardloom.llm.union_find import union_find, with_roots
from cardloom.operators.scans import HOT_GROUP_SETTING
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    components,
    documents,
    apply_random_edits,
    random_text,
    write_documents_table,
)
from tests.support import clone_session, to_sorted_tuples


def shingles(line: str) -> set[bytes]:
    encoded = line.encode("utf-16-le")
    return {
        encoded[start : start + 16] for start in range(0, max(1, len(encoded) - 15), 2)
    }


def test_keeps_first_line_per_component(session, capsys):
    rng = random.Random(1)
    frequent_line = random_text(rng, 40)
    long_line = random_text(rng, 4_000)
    chain = [random_text(rng, 40)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    lines = [
        *chain,
        *[frequent_line] * 10,
        *(
            apply_random_edits(rng, frequent_line, rng.choice([1, 1, 4]))
            for _ in range(50)
        ),
    ]
    lines += [
        long_line,
        apply_random_edits(rng, long_line, 20),
        "Ok.",
        "Ok.",
        "",
        "",
        *(random_text(rng, 9) for _ in range(30)),
    ]
    rng.shuffle(lines)
    texts = [
        "\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4)
    ] + EDGE_CASE_TEXTS * 2
    rows = [*enumerate(texts), (None, f"{frequent_line}\nits own line")]

    records = [
        (doc_id, line_no, line)
        for doc_id, text in rows
        for line_no, line in enumerate((text or "").split("\n"))
    ]
    records = [record for record in records if record[2].strip(" \t\r")]
    component_ids, _ = components([shingles(line) for *_, line in records], 80)
    removed = {
        record[:2]
        for index, record in enumerate(records)
        if component_ids[index] != index
    }

    def drop_removed_lines(doc_id, text):
        return text and "\n".join(
            line
            for line_no, line in enumerate(text.split("\n"))
            if (doc_id, line_no) not in removed
        )

    result_df = dedup_lines(
        documents(session, [*rows, rows[0]]),
        LineSimilarity(bands=22, band_rows=3, columns=11),
        crowded_lines=6,
    )
    actual = to_sorted_tuples(
        result_df, "doc_id", "text", "removed_lines", "row", "removed"
    )
    assert len(actual) == len(rows) + 1
    assert {row[:2] + row[3:] for row in actual} == {
        (doc_id, drop_removed_lines(doc_id, text), "own", "own")
        for doc_id, text in rows
    }
    assert {
        (doc_id, line_no)
        for doc_id, _, line_numbers, *_ in actual
        for line_no in line_numbers
    } == removed
    result_df.explain()
    assert "Python" not in capsys.readouterr().out


def make_line_variants(count: int) -> list[str]:
    """Generate lines that each replace one of five long words. Only lines that replace the same word are similar."""
    rng = random.Random(5)
    template = " {} ".join(random_text(rng, 3) for _ in range(6))
    words = [rng.randbytes(7).hex() for _ in range(5)]
    return [
        template.format(
            *(
                f"{variant_id:04d}" if index == variant_id % 5 else word
                for index, word in enumerate(words)
            )
        )
        for variant_id in rng.sample(range(10_000), count)
    ]


def test_query_matches_brute_force_with_few_candidate_pairs_per_line(
    session, tmp_path, monkeypatch
):
    def table_spy(scratch, df, **options):
        stored_df = original_table(scratch, df, **options)
        pair_counts[-1] += stored_df.count() if "other" in stored_df.columns else 0
        return stored_df

    original_table = ScratchSpace.table
    pair_counts = []
    retained_ids = []
    monkeypatch.setattr(ScratchSpace, "table", table_spy)
    for count in (500, 4_000):
        pair_counts.append(0)
        data_dir = write_documents_table(
            session, tmp_path / str(count), enumerate(make_line_variants(count))
        )
        retained_ids.append(
            {
                doc_id
                for doc_id, in to_sorted_tuples(
                    queries.line_dedup(session, data_dir).filter("text != ''"), "doc_id"
                )
            }
        )

    assert retained_ids[0] == set(
        components(list(map(shingles, make_line_variants(500))), 80)[0]
    )
    assert len(retained_ids[0]) == len(retained_ids[1]) == 5
    # Enumerating all similar pairs would produce 400 pairs per line.
    assert pair_counts[1] <= 25 * 4_000, pair_counts


def test_does_not_recheck_line_pairs_for_each_shared_bucket(session, monkeypatch):
    def with_roots_spy(df, *args):
        member_counts.append(df.count() if "bucket" in df.columns else 0)
        return with_roots(df, *args)

    rng, member_counts = random.Random(6), []
    monkeypatch.setattr(line_dedup, "with_roots", with_roots_spy)
    lines = [random_text(rng, 60) for _ in range(50)]
    docs_df = documents(
        session,
        enumerate([*lines, *(apply_random_edits(rng, line, 1) for line in lines)]),
    )
    assert to_sorted_tuples(
        dedup_lines(docs_df).filter("text != ''"), "doc_id", "text"
    ) == list(enumerate(lines))
    # Each pair shares about 14 buckets.
    assert sum(member_counts) <= len(lines)


def test_skewed_buckets_and_sort_merge_joins_match_brute_force(session, monkeypatch):
    monkeypatch.setattr(line_dedup, "_HASHED_LINES", 0)
    lines = make_line_variants(40)
    docs_df = documents(
        clone_session(session, {HOT_GROUP_SETTING: 6}), enumerate(lines)
    )
    component_ids, _ = components(list(map(shingles, lines)), 80)
    assert to_sorted_tuples(dedup_lines(docs_df).filter("text != ''"), "doc_id") == [
        (doc_id,) for doc_id in sorted(set(component_ids))
    ]


def test_exact_verification_counts_distinct_shingles(session):
    rng = random.Random(7)
    line = random_text(rng, 30)[:107]
    lines = [
        line,
        line[:87],
        line[:86],
        f"{line} " * 4,
        line[:50] * 4,
        "ab" * 50,
        "ab" * 5,
        "ab",
    ]
    sets = list(map(shingles, lines))
    pairs = [(left, right) for right in range(len(lines)) for left in range(right)]
    links = [
        (a, b)
        for a, b in sorted(pairs)
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]
    assert {(0, 1), (0, 3), (5, 6)} <= set(links) and (0, 2) not in links
    lines_df = session.createDataFrame(enumerate(lines), "line_id long, line string")
    with ScratchSpace(session) as scratch:
        verified_df = LineSimilarity().verified(
            session.createDataFrame(pairs, "one long, other long"), lines_df, scratch
        )
        assert to_sorted_tuples(verified_df) == links


def test_default_lsh_bands_find_pairs_just_above_threshold(session):
    rng, pairs = random.Random(2), []
    while len(pairs) < 500:
        line = random_text(rng, rng.randint(8, 60))
        edited = apply_random_edits(rng, line, rng.randint(1, 3))
        if (
            0.8
            <= len(shingles(line) & shingles(edited))
            / len(shingles(line) | shingles(edited))
            < 0.83
        ):
            pairs.append((len(pairs), [line, edited]))
    lines_df = session.createDataFrame(pairs, "pair long, lines array<string>").select(
        "pair", F.posexplode("lines").alias("side", "line")
    )
    buckets = [
        set(row[2])
        for row in to_sorted_tuples(
            LineSimilarity().banded(lines_df, "pair", "side"), "pair", "side", "buckets"
        )
    ]
    assert (
        sum(bool(left & right) for left, right in zip(buckets[::2], buckets[1::2]))
        >= 490
    )
    assert not any(left & right for left, right in zip(buckets[1::2], buckets[2::2]))


def test_prefix_filter_has_no_false_negatives_and_prunes_template_only_matches(session):
    rng = random.Random(3)
    template = random_text(rng, 20)
    lines = [f"{template} {random_text(rng, 8)}" for _ in range(100)]
    lines += [line[:-2] for line in lines[:10]] + [line[20:] for line in lines[10:20]]
    sets = list(map(shingles, lines))
    links = {
        (left, right)
        for right in range(len(sets))
        for left in range(right)
        if 5 * len(sets[left] & sets[right]) >= 4 * len(sets[left] | sets[right])
    }
    lines_df = session.createDataFrame(
        enumerate(lines), "line_id long, line string"
    ).withColumn("root", F.col("line_id"))
    with ScratchSpace(session) as scratch:
        sketches_df = (
            LineSimilarity().sketched(lines_df).join(lines_df.drop("root"), "line_id")
        )
        prefixes_df = LineSimilarity().prefixed(sketches_df, scratch, 10)
        candidates = set(
            to_sorted_tuples(
                LineSimilarity().prefix_pairs(prefixes_df, F.lit(True), 10),
                "one",
                "other",
            )
        )
    assert (
        len(links) >= 20 and links <= candidates and len(candidates) <= 2 * len(links)
    )


def test_union_find_merges_shuffled_chain_and_resumes_from_existing_roots(session):
    nodes = random.Random(4).sample(range(40), 40)
    with ScratchSpace(session) as scratch:
        links_df = session.createDataFrame(
            [*zip(nodes, nodes[1:]), (50, 51), (51, 50), (60, 60)], "a long, b long"
        )
        roots_df = union_find(links_df, scratch)
        assert to_sorted_tuples(roots_df) == [
            *((node, 0) for node in range(1, 40)),
            (51, 50),
        ]
        roots_df = union_find(
            session.createDataFrame([(51, -1)], "a long, b long"), scratch, roots_df
        )
        assert to_sorted_tuples(roots_df.filter("node >= 39")) == [
            (39, 0),
            (50, -1),
            (51, -1),
        ]
