"""Group near-duplicate documents by their SimHash fingerprints.

Fingerprints are deduplicated, then partitioned into cells so that any two within the maximum
Hamming distance share a cell: if the bits are split into `max_distance + 1` bands, at least one
band must match (pigeonhole principle). An oversized cell, such as one for a text with many near
duplicates, is split again on the bits that vary among its members. Each task loads its cells into a
`GrayIndex` to find the matching pairs, and emits one edge per fingerprint instead of all pairs. The
connected components of these edges are the groups.
"""

from __future__ import annotations

import math
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.llm.batches import (
    NON_WHITESPACE_TABLE,
    Batches,
    Words,
    to_bytes_array,
    to_list_array,
    map_texts,
    lengths_to_offsets,
    spread,
)
from linemill.llm.corpus import (
    with_row_ids,
    exclude_rows,
    materialize,
    materialize_with_metrics,
)
from linemill.llm.gray_index import GrayIndex
from linemill.operators.graph import component_labels
from linemill.operators.skew import lookup_join
from linemill.plans.limits import get_shuffle_partitions
from linemill.plans.materialize import MaterializedFrame

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
CELL_SIZE = 2**15

_SEED = 42
_FINGERPRINTS_PER_INDEX = 2**10
_BYTE_TO_BITS = np.arange(256)[:, None] >> np.arange(8) & 1


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `(doc_id, fingerprint, component_id)` for every row.

    Text is split on ASCII whitespace and A-Z is lowercased. A shingle is `shingle_words`
    consecutive words joined by spaces, or all words of a shorter text. A fingerprint bit is set if
    it is set in the XXH64 hash of more than half of the shingles, counting duplicates. Documents
    are linked if their Hamming distance is at most `max_distance`; `component_id` is the smallest
    id in the connected component.

    A null or wordless text has fingerprint 0, which is matched like any other. Rows with a null id
    are still grouped, and `component_id` is null only if every id in the group is null. Duplicate
    rows share a group. Long texts are not truncated, other columns are ignored, and empty input
    gives empty output.
    """
    grouped = _assign_components(
        with_row_ids(docs.select("doc_id", "text")), shingle_words, max_distance
    )
    return grouped.select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, with all its columns."""
    rows = with_row_ids(docs)
    grouped = _assign_components(rows, shingle_words, max_distance)
    return exclude_rows(rows, grouped.where(F.col("number") != F.col("first.number")))


def link_fingerprints(
    distinct_fingerprints: MaterializedFrame,
    max_distance: int = MAX_DISTANCE,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """Return `(src, dst)` edges with the same connectivity as all pairs within `max_distance`."""
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")

    def find_edges(cells: pa.Table) -> pa.Table:
        index = GrayIndex(np.unique(cells["fingerprint"].to_numpy()).view(np.uint64))
        edges = np.stack([index.fingerprints, index.linked_groups(max_distance)]).view(
            np.int64
        )
        return pa.table(list(edges[:, edges[0] != edges[1]]), names=["src", "dst"])

    members, num_rows = _partition_into_cells(
        distinct_fingerprints, max_distance + 1, cell_size
    )
    num_partitions = get_shuffle_partitions(members.sparkSession)
    num_indexes = max(math.ceil(num_rows / _FINGERPRINTS_PER_INDEX), 2 * num_partitions)
    bucketed = members.select(
        "fingerprint", F.pmod("cell", F.lit(num_indexes)).alias("index")
    )
    return (
        bucketed.groupBy("index")
        .applyInArrow(find_edges, "src bigint, dst bigint")
        .distinct()
    )


def _assign_components(
    rows: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return `(number, doc_id, fingerprint, first)` for every row.

    `first` is the `(number, doc_id)` of the component's representative, its earliest row.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    fingerprinted = materialize(
        map_texts(
            rows.select("number", "doc_id", "text"),
            partial(_compute_fingerprints, shingle_words=shingle_words),
            "number bigint, doc_id bigint, fingerprint bigint",
        )
    )
    first_doc = F.min(F.struct("number", "doc_id")).alias("first")
    distinct_fingerprints = materialize_with_metrics(
        fingerprinted.groupBy("fingerprint").agg(first_doc)
    )
    edges = materialize_with_metrics(
        link_fingerprints(distinct_fingerprints, max_distance)
    )

    labels = component_labels(edges).select(F.col("id").alias("fingerprint"), "label")
    labeled = materialize(
        lookup_join(distinct_fingerprints.frame, labels, ["fingerprint"])
    )
    representatives = labeled.groupBy("label").agg(F.min("first").alias("first"))
    candidates = lookup_join(labeled.drop("first"), representatives, ["label"]).drop(
        "label"
    )
    by_fingerprint = distinct_fingerprints.frame.unionByName(candidates).groupBy(
        "fingerprint"
    )
    return lookup_join(
        fingerprinted,
        by_fingerprint.agg(F.min("first").alias("first")),
        ["fingerprint"],
    )


def _compute_fingerprints(batches: Batches, shingle_words: int) -> Batches:
    for batch in batches:
        words = Words.split(
            to_bytes_array(batch["text"]), NON_WHITESPACE_TABLE, lower=True
        )
        space = pa.scalar(b" ", pa.large_binary())
        joined_text = pc.binary_join(
            to_list_array(words.to_arrow(), words.first[[0, -1]]), space
        )[0].as_py()
        word_offsets = lengths_to_offsets(words.ends - words.starts + 1)

        shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
        doc_indices, positions = spread(shingle_counts)
        starts = words.first[doc_indices] + positions
        ends = starts + np.minimum(words.counts, shingle_words)[doc_indices]
        slices = map(
            slice, memoryview(word_offsets[starts]), memoryview(word_offsets[ends] - 1)
        )
        digests = map(
            xxhash.xxh64_intdigest, map(joined_text.__getitem__, slices), repeat(_SEED)
        )
        hashes = (
            np.fromiter(digests, "<u8", len(doc_indices)).view(np.uint8).reshape(-1, 8)
        )

        histograms = (
            np.bincount(doc_indices << 8 | byte, minlength=256 * len(batch))
            for byte in hashes.T
        )
        bit_counts = np.hstack(
            [histogram.reshape(-1, 256) @ _BYTE_TO_BITS for histogram in histograms]
        )
        bits = np.packbits(
            2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little"
        )
        yield batch.drop_columns("text").append_column(
            "fingerprint", bits.view("<i8").ravel()
        )


def _partition_into_cells(
    distinct_fingerprints: MaterializedFrame, num_bands: int, cell_size: int
) -> tuple[DataFrame, int]:
    """Return `(fingerprint, cell)` rows and their estimated count. Near duplicates share a cell."""
    band_masks = [
        sum(1 << bit for bit in range(band, 64, num_bands)) for band in range(num_bands)
    ]
    masks = F.array(
        *map(F.lit, np.array(band_masks, np.uint64).view(np.int64).tolist())
    )
    pending = distinct_fingerprints.frame.select(
        "fingerprint", F.lit(0).alias("cell"), masks.alias("masks")
    )
    varying_bits = (
        F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint")).alias("varying")
    )
    cell = F.xxhash64(
        "cell", "pos", F.col("fingerprint").bitwiseAND(F.col("col"))
    ).alias("cell")
    completed = []
    num_rows = num_bands * distinct_fingerprints.rows
    while True:
        members = pending.select("*", F.posexplode("masks")).select("fingerprint", cell)
        cell_stats = members.groupBy("cell").agg(
            F.count("*").alias("size"), varying_bits
        )
        oversized = cell_stats.where(
            (F.col("size") > cell_size) & (F.bit_count("varying") >= num_bands)
        )
        to_split = materialize_with_metrics(
            oversized.withColumn("masks", _split_into_masks(num_bands)),
            size=F.sum("size"),
        )
        if not to_split.rows:
            return reduce(DataFrame.unionByName, completed, members), num_rows
        with_masks = materialize(
            lookup_join(members, to_split.select("cell", "masks"), ["cell"], "left")
        )
        completed.append(with_masks.where(F.col("masks").isNull()).drop("masks"))
        pending = with_masks.where(F.col("masks").isNotNull())
        num_rows += (num_bands - 1) * to_split.figures["size"]


def _split_into_masks(num_bands: int) -> Column:
    """Distribute the set bits of `varying` round-robin across `num_bands` bitmasks."""
    set_bits = "filter(sequence(0, 63), bit -> getbit(varying, bit) = 1)"
    band_bits = f"filter({set_bits}, (bit, nth) -> nth % {num_bands} = part)"
    mask = f"aggregate({band_bits}, 0L, (mask, bit) -> mask | shiftleft(1L, bit))"
    return F.expr(f"transform(sequence(0, {num_bands - 1}), part -> {mask})")
