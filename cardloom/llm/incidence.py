"""Build the rows of the document-by-shingle incidence matrix, dropping shingles that occur in only one document.

Documents are hash-partitioned into shards. Each shard sends its distinct shingles once, packed and pre-aggregated, to
the tasks that own their hash ranges, and receives back those that occur more than once in the corpus. A shingle that
appears in every document therefore costs only one entry per shard. The messages carry truncated hashes. A collision can
only overestimate a shingle's frequency, which adds a little work but never drops a matching pair.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.llm.arrays import to_binary_array, run_offsets, unpack_binary
from cardloom.llm.documents import DOC_KEY, DOC_KEY_SCHEMA, key_columns, sanitize_text
from cardloom.llm.words import Words

_MESSAGE_SCHEMA = "shard long, owner long, hashes binary, counts binary"
_ROW_SCHEMA = f"{DOC_KEY_SCHEMA}, size long, fingerprint binary, shared binary, prefix array<long>, anchor long"


def build_incidence_rows(
    docs: DataFrame, shingle_words: int, threshold: Fraction, shard_bytes: int
) -> DataFrame:
    """Return one row per distinct document, with the ``size`` of its shingle set.

    A document that shares less than ``threshold`` of its shingles with the rest of the corpus cannot match any other,
    so its remaining columns are null. All other documents get a ``fingerprint`` of the set, the ``shared`` shingles,
    the smallest of these as ``anchor``, and a ``prefix`` for prefix filtering: enough of the rarest shared shingles
    that the prefixes of any two matching documents must overlap.
    """
    num_shards = (
        docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // shard_bytes + 1
    matrix = _IncidenceMatrix(shingle_words, threshold, owners=num_shards // 2 + 1)
    texts = docs.select(*key_columns(), sanitize_text().alias("text"))
    sharded = (
        texts.withColumn("shard", F.pmod(F.xxhash64(*DOC_KEY), F.lit(num_shards)))
        .repartition("shard")
        .distinct()
    )
    partial_counts = sharded.groupBy("shard").applyInArrow(
        lambda shard_docs: matrix.send(shard_docs), _MESSAGE_SCHEMA
    )
    global_counts = partial_counts.groupBy("owner").applyInArrow(
        _count_shared_shingles, _MESSAGE_SCHEMA
    )
    cogrouped = sharded.groupBy("shard").cogroup(global_counts.groupBy("shard"))
    return cogrouped.applyInArrow(
        lambda shard_docs, counts: matrix.rows(shard_docs, counts), _ROW_SCHEMA
    )


@dataclass(frozen=True)
class _IncidenceMatrix:
    shingle_words: int
    threshold: Fraction
    owners: int

    def send(self, docs: pa.Table) -> pa.Table:
        shingles = np.sort(Words.of(docs["text"]).shingle_sets(self.shingle_words)[0])
        runs = run_offsets(shingles)
        distinct = shingles[runs[:-1]]
        owners = self._owners(distinct)
        offsets = run_offsets(owners)
        return pa.table(
            {
                "shard": pa.repeat(docs["shard"][0], len(offsets) - 1),
                "owner": owners[offsets[:-1]],
                "hashes": to_binary_array(distinct.astype(np.uint32), offsets),
                "counts": to_binary_array(
                    _clip_counts(np.diff(runs), np.uint8), offsets
                ),
            }
        )

    def rows(self, docs: pa.Table, global_counts: pa.Table) -> pa.Table:
        shingles, offsets = Words.of(docs["text"]).shingle_sets(self.shingle_words)
        hashes, hash_offsets = unpack_binary(global_counts["hashes"], np.uint32)
        shared_keys = (
            np.repeat(global_counts["owner"].to_numpy(), np.diff(hash_offsets)) << 32
            | hashes
        )
        matches = pc.index_in(
            self._owners(shingles) << 32 | shingles.astype(np.uint32),
            pa.array(shared_keys),
        )
        shared_indices = np.flatnonzero(matches.is_valid())
        counts = unpack_binary(global_counts["counts"], np.uint16)[0][
            matches.drop_null().to_numpy()
        ]
        shared = shingles[shared_indices].view(np.int64)
        shared_offsets = np.searchsorted(shared_indices, offsets).tolist()

        rows = []
        for start, stop, shared_start, shared_stop in zip(
            offsets.tolist(), offsets[1:].tolist(), shared_offsets, shared_offsets[1:]
        ):
            slack = (
                shared_stop - shared_start - math.ceil(self.threshold * (stop - start))
            )
            doc_shared = shared[shared_start:shared_stop]
            rows.append(
                {
                    "fingerprint": xxhash.xxh3_128_digest(shingles[start:stop]),
                    "shared": doc_shared.tobytes(),
                    "prefix": doc_shared[
                        np.argsort(counts[shared_start:shared_stop], kind="stable")[
                            : slack + 1
                        ]
                    ],
                    "anchor": doc_shared[0],
                }
                if slack >= 0 and stop > start
                else {}
            )
        column_types = {
            "fingerprint": pa.binary(),
            "shared": pa.binary(),
            "prefix": pa.list_(pa.int64()),
            "anchor": pa.int64(),
        }
        matches = {
            name: pa.array([row.get(name) for row in rows], dtype)
            for name, dtype in column_types.items()
        }
        return pa.table(
            {name: docs[name] for name in DOC_KEY}
            | {"size": np.diff(offsets)}
            | matches
        )

    def _owners(self, shingles: np.ndarray) -> np.ndarray:
        return ((shingles >> 32) * self.owners >> 32).view(np.int64)


def _count_shared_shingles(messages: pa.Table) -> pa.Table:
    """Sum shingle counts across shards and filter each message to the shingles that occur more than once."""
    hashes, offsets = unpack_binary(messages["hashes"], np.uint32)
    # Sorting the hash and index packed into one integer is several times faster than an argsort.
    sorted_keys = np.sort(
        hashes.astype(np.uint64) << 32 | np.arange(len(hashes), dtype=np.uint64)
    )
    sort_order = sorted_keys.astype(np.uint32)
    runs = run_offsets(sorted_keys >> 32)
    totals = np.add.reduceat(
        unpack_binary(messages["counts"])[0][sort_order], runs[:-1], dtype=np.int64
    )
    counts = np.empty(len(hashes), np.uint16)
    counts[sort_order] = np.repeat(_clip_counts(totals, np.uint16), np.diff(runs))
    shared_indices = np.flatnonzero(counts > 1)
    offsets = np.searchsorted(shared_indices, offsets)
    payload = {
        "hashes": to_binary_array(hashes[shared_indices], offsets),
        "counts": to_binary_array(counts[shared_indices], offsets),
    }
    return pa.table({"shard": messages["shard"], "owner": messages["owner"]} | payload)


def _clip_counts(counts: np.ndarray, dtype: type) -> np.ndarray:
    """Clip counts to the maximum value of ``dtype``.

    This is safe because counts above one are only used to order shingles, and any order yields the same matching pairs.
    """
    return np.minimum(counts, np.iinfo(dtype).max).astype(dtype)
