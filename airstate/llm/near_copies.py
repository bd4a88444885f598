"""Documents that share most of their word shingles.

Two documents are linked when the Jaccard similarity of their shingle sets
reaches a threshold.  The join is exact:

1. Linked documents surely share a number of the first shingles of each, in
   any fixed order (``spare``); rare ones come first, by a rough frequency table.
   So each document may leave out the most common half of these, which are
   those of passages that many documents quote, and one shared shingle is left.
2. Documents that still share a shingle form families, searched in blocks.
3. In a block, each document looks for all that occur in enough of its
   shingles' inverted lists: short lists are merged, and what they yield is
   looked up in the long ones (DivideSkip).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from airstate.llm.components import components
from airstate.llm.counting import count_table
from airstate.llm.staging import with_ids, without_ids, written
from airstate.llm.wordhash import shingle_sets

SHINGLE_WORDS = 5
#: Similarity, in hundredths, from which two documents are linked.
MIN_PERCENT = 80
#: Counters of the frequency table: 2^22, whatever the number of shingles.
COUNTERS = 1 << 22
#: Shingles searched together; a larger family is spread over pairs of blocks.
BLOCK_SHINGLES = 1 << 21


def spare(n: int, percent: int) -> int:
    """How many shingles a document of ``n`` surely shares with a linked one as
    large or larger, among the first ``n - percent * n / 100 + spare`` of each."""
    return percent * n // 100 // 4 + 1


def _frequencies(docs: DataFrame, size: int) -> np.ndarray:
    """About how many documents hold the shingles of each counter."""

    def count(table: np.ndarray, batch: pa.RecordBatch) -> None:
        for _, shingles in shingle_sets(batch.column(0), size):
            table[(shingles % np.uint64(COUNTERS)).astype(np.int64)] += 1

    return np.minimum(count_table(docs.select("text"), count, COUNTERS), 65535).astype(np.uint16)


def _profiles(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document: the number of shingles, the first document of its task
    with the same set, and, for that first one only, the rarest shingles."""
    frequencies = docs.sparkSession.sparkContext.broadcast(_frequencies(docs, size))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, first = frequencies.value, {}
        for batch in batches:
            ids = batch.column(0).to_pylist()
            counts, twins, rarest = [], [], []
            for row, shingles in shingle_sets(batch.column(1), size):
                n = len(shingles)
                digest = (n, int(shingles.sum()), int((shingles * (shingles >> np.uint64(7))).sum()))
                twin = first.setdefault(digest, ids[row]) if n and ids[row] is not None else ids[row]
                take = 0
                if n and twin is ids[row]:
                    take = min(n, n - -(-percent * n // 100) + spare(n, percent))
                    rare = table[(shingles % np.uint64(COUNTERS)).astype(np.int64)]
                    shingles = shingles[np.lexsort((shingles, rare))[:take]]
                counts.append(n)
                twins.append(twin)
                rarest.append(shingles[:take].view(np.int64))
            ends = np.cumsum([0, *map(len, rarest)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids, pa.int64()),
                    pa.array(counts, pa.int64()),
                    pa.array(twins, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rarest)) if rarest else pa.array([], pa.int64())),
                ],
                ["doc_id", "n_shingles", "twin", "rarest"],
            )

    return docs.select("doc_id", "text").mapInArrow(profile, "doc_id long, n_shingles long, twin long, rarest array<long>")


def occurrence_search(sets: list[np.ndarray], left: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """(i, all j > i linked with i).  Where ``left`` holds more than one value,
    only documents with different values are compared."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    tokens = np.concatenate(sets)
    order = np.argsort(tokens, kind="stable")
    owner = owner[order]
    _, starts, token_of = np.unique(tokens[order], return_index=True, return_inverse=True)
    lengths = np.diff(starts, append=len(tokens))
    number = np.empty(len(tokens), np.int64)
    number[order] = token_of
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    mixed = bool((left != left[0]).any())
    for i, n in enumerate(sizes):
        lists = number[ends[i] - n : ends[i]]
        lists = lists[lengths[lists] > 1]
        need = -(-percent * n // 100)
        if len(lists) < need:
            continue
        lists = lists[np.argsort(lengths[lists], kind="stable")]
        skip = int(need / (1 + 0.01 * np.log2(1 + lengths[lists[-1]]))) if need > 1 else 0
        skip = min(skip, need - 1)
        short, long = lists[: len(lists) - skip], lists[len(lists) - skip :]
        merged = np.concatenate([owner[starts[t] : starts[t] + lengths[t]] for t in short])
        found = np.bincount(merged[merged > i] - i, minlength=1)
        candidates = np.flatnonzero(found >= max(1, need - skip))
        if mixed:
            candidates = candidates[left[candidates + i] != left[i]]
        overlap = found[candidates]
        candidates = candidates + i
        for t in long:
            if not len(candidates):
                break
            members = owner[starts[t] : starts[t] + lengths[t]]
            at = np.searchsorted(members, candidates)
            overlap = overlap + (members[np.minimum(at, len(members) - 1)] == candidates)
        linked = candidates[100 * overlap >= percent * (n + sizes[candidates] - overlap)]
        if len(linked):
            yield i, linked


def _search_blocks(size: int, percent: int):
    """Search the blocks of a partition, which come one after another."""

    def links(rows: list[tuple[int, int, int]], sets: list[np.ndarray]) -> pa.RecordBatch:
        pairs = []
        begin = 0
        blocks = np.array([r[1] for r in rows])
        for end in [*(np.flatnonzero(np.diff(blocks)) + 1), len(rows)]:
            ids = np.array([r[0] for r in rows[begin:end]])
            sides = np.array([r[2] for r in rows[begin:end]])
            for i, others in occurrence_search(sets[begin:end], sides, percent) if end - begin > 1 else ():
                pairs.append((np.full(len(others), ids[i]), ids[others]))
            begin = end
        a, b = (np.concatenate(c) for c in zip(*pairs)) if pairs else (np.zeros(0, np.int64),) * 2
        nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
        low = nodes.copy()
        np.minimum.at(low, at, np.concatenate([b, a]))
        spanning = _spanning(at[: len(a)], at[len(a) :], len(nodes))
        return pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[spanning])], ["a", "b"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, sets, held = [], [], 0
        for batch in batches:
            keys = list(zip(*(batch.column(c).to_pylist() for c in ("doc_id", "block", "side"))))
            for row, shingles in shingle_sets(batch.column("text"), size):
                if held > BLOCK_SHINGLES and keys[row][1] != rows[-1][1]:
                    yield links(rows, sets)
                    rows, sets, held = [], [], 0
                rows.append(keys[row])
                sets.append(shingles)
                held += len(shingles)
        if rows:
            yield links(rows, sets)

    return search


def _spanning(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` nodes, the smallest node it is connected with."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def near_copies(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: n_shingles, and component_id, the
    smallest id that can be reached over links, its own included.

    Texts with fewer words than a shingle count as one shingle; empty and null
    texts have none and no links.  A row without an id takes no part in links,
    and rows that share an id are one document with several texts.
    """
    docs = docs.select("doc_id", "text")
    profiles = written(_profiles(docs, size, percent), "near-copies")
    # The linked document may be smaller: percent * n / 100 shingles at least.
    smallest = f"({percent} * n_shingles + 99) div 100"
    sure = f"cast({percent} * ({smallest}) div 100 div 4 + 1 as int)"
    lists = profiles.select("doc_id", F.expr(sure).alias("spare"), F.explode("rarest").alias("token"))
    holders = F.count("*").over(Window.partitionBy("token"))
    lists = lists.withColumn("holders", holders).where("holders > 1")
    document = Window.partitionBy("doc_id")
    place = F.row_number().over(document.orderBy(F.desc("holders"), "token"))
    lists = lists.withColumns({"place": place, "shared": F.count("*").over(document)})
    lists = lists.where("shared >= spare and place > (spare - 1) div 2")
    pivot = F.min("doc_id").over(Window.partitionBy("token"))
    shared = lists.select("doc_id", pivot.alias("pivot")).where("doc_id <> pivot").distinct()
    families = components(shared.toDF("a", "b"))
    sizes = profiles.where("doc_id = twin").select(F.col("doc_id").alias("node"), "n_shingles")
    members = families.join(sizes, "node")
    blocks = members.groupBy("root").agg(F.ceil(2 * F.sum("n_shingles") / BLOCK_SHINGLES).alias("parts"))
    side = F.pmod(F.xxhash64("node"), F.col("parts"))
    members = written(
        members.join(blocks, "root")
        .select(F.col("node").alias("doc_id"), "root", side.alias("side"), F.explode(F.expr("sequence(0L, parts - 1)")).alias("other"))
        .select("doc_id", "side", F.xxhash64("root", F.least("side", "other"), F.greatest("side", "other")).alias("block")),
        "near-copies",
    )
    texts = with_ids(docs, members.select("doc_id").distinct()).join(members, "doc_id")
    found = (
        texts.repartition("block")
        .sortWithinPartitions("block", "doc_id")
        .mapInArrow(_search_blocks(size, percent), "a long, b long")
    )
    twins = profiles.where("doc_id <> twin").select(F.col("doc_id").alias("a"), F.col("twin").alias("b"))
    groups = components(found.unionByName(twins)).withColumnRenamed("node", "doc_id")
    return profiles.join(groups, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")
    )


def drop_near_copies(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """``docs`` with one document of each group of near copies, that with the
    smallest id.  Rows without an id stay."""
    extra = near_copies(docs, size, percent).where("component_id <> doc_id").select("doc_id")
    return without_ids(docs, written(extra, "near-copies"))
