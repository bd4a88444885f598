"""Vectors that point in almost the same direction as another one of their label.

1. Random projections to eight dimensions, several of them, are decoded to
   points of the E8 lattice; a vector enters the cells of the nearest point and
   of the next ones around it.
2. Vectors that share a cell and aren't clearly apart, by rounded components,
   form families.
3. In each family all cosines are computed in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstate.llm.components import components
from airstate.llm.lattice import cells
from airstate.llm.staging import sieve, split, written
from airstate.llm.vectors import all_finite, join_groups, matrix
from airstate.llm.wordhash import mix

MIN_COSINE = 0.93
#: Tables, neighbouring cells that a vector also enters in each, and the size of
#: a cell.  Pairs at a cosine of 0.93 share a cell with a probability of 0.98,
#: closer ones more often.
TABLES, PROBES, WIDTH = 3, 2, 1.6
#: Cosine from which a vector stands for another one while families are formed.
COVER = 0.99
#: Largest error of a cosine of vectors rounded to bytes.
ROUNDING = 0.02
#: Vectors of a family compared by one task; larger families are spread over
#: pairs of blocks.
BLOCK_ROWS = 4096


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1; divided by the largest component first, so that
    squares neither overflow nor vanish."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def _cell_keys(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """One row of cell keys per vector.  Labels and lengths have their own cells."""
    length = vectors.shape[1]
    rng = np.random.default_rng(length)
    keys = []
    for table in range(TABLES):
        projected = vectors @ rng.normal(size=(length, 8)) / WIDTH + rng.random(8)
        key = np.full((len(vectors), PROBES + 1), length * TABLES + table, np.uint64)
        key = mix(key + labels[:, None].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        for coordinates in np.moveaxis(cells(projected, PROBES), 2, 0):
            key = mix(key * np.uint64(31) + coordinates.astype(np.uint64))
        keys.append(key)
    return np.concatenate(keys, axis=1).view(np.int64)


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(cell, node, rounded vector) for every cell that a vector enters."""
    for batch in batches:
        lengths = batch.column("embedding").value_lengths().to_numpy()
        for length in np.unique(lengths):
            part = batch.filter(pa.array(lengths == length))
            vectors = _unit(matrix(part.column("embedding")))
            keys = _cell_keys(vectors, part.column("label").to_numpy())
            rounded = np.rint(vectors * (127 / np.abs(vectors).max(axis=1, keepdims=True))).astype(np.int8)
            packed = np.frombuffer(rounded.tobytes(), f"V{length}")
            nodes = part.column("node").to_numpy()
            for column in keys.T:
                columns = [pa.array(column), pa.array(nodes), pa.array(packed.tolist(), pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["cell", "node", "rounded"])


def _rows_of(rounded: pa.Array) -> np.ndarray:
    """Unit vectors of rounded ones, padded with zeros to a common length."""
    lengths = np.array([len(x) for x in rounded.to_pylist()])
    out = np.zeros((len(lengths), lengths.max(initial=0)), np.float32)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        out[rows, :length] = np.frombuffer(b"".join(rounded.take(pa.array(rows)).to_pylist()), np.int8).reshape(len(rows), -1)
    return out / np.sqrt((out**2).sum(axis=1, keepdims=True))


def _candidates(min_cosine: float):
    """Links that join all vectors of a cell that may be near each other.

    The first vector of a cell is compared with all others, then the first one
    that is left, and so on.  Vectors close to it aren't compared again: it
    stands for them, for which ``least`` allows.  So a cell full of near copies
    takes one step, and of a cell that goes on in the next batch only those are
    kept that stand for others."""
    angle = np.arccos(min_cosine) + np.arccos(COVER)
    least = np.cos(min(angle, np.pi)) - ROUNDING

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, node, vectors = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, 0), np.float32)
        for batch in batches:
            if not len(batch):
                continue
            new = _rows_of(batch.column("rounded"))
            width = max(new.shape[1], vectors.shape[1])
            vectors = np.concatenate([np.pad(v, ((0, 0), (0, width - v.shape[1]))) for v in (vectors, new)])
            cell = np.concatenate([cell, batch.column("cell").to_numpy()])
            node = np.concatenate([node, batch.column("node").to_numpy()])
            left, last, found, kept = np.arange(len(cell)), cell[-1], [], []
            while len(left):
                first = np.append(True, cell[left[1:]] != cell[left[:-1]])
                leader = left[first]
                kept.append(leader[cell[leader] == last])
                of = leader[np.cumsum(first) - 1]
                left, of = left[~first], of[~first]
                cosine = np.einsum("nd,nd->n", vectors[left], vectors[of])
                near = cosine >= least
                found.append(np.stack([node[left[near]], node[of[near]]]))
                left = left[cosine < COVER]
            links = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(links[0]), pa.array(links[1])], ["a", "b"])
            kept = np.concatenate(kept)
            cell, node, vectors = cell[kept], node[kept], vectors[kept]

    return run


def _joined(linked: list[np.ndarray], n: int) -> np.ndarray:
    """The first node that each of ``n`` nodes is connected with, given which are
    linked as bits, in blocks of rows."""
    root = np.arange(n)
    while True:
        new, begin = root.copy(), 0
        for bits in linked:
            rows = np.arange(begin, begin + len(bits))
            begin += len(bits)
            least = np.where(np.unpackbits(bits, axis=1, count=n).view(bool), new, n).min(axis=1)
            least = np.minimum(least, new[rows])
            np.minimum.at(new, root[rows], least)
            new[rows] = np.minimum(new[rows], least)
        while (new[new] != new).any():
            new = new[new]
        if (new == root).all():
            return root
        root = new


def _compare(min_cosine: float):
    """Exact links within blocks of rows (node, side, cross, copies, embedding)
    that come one after another, in a cross block only those between its two
    sides.  Per node: how many vectors it is linked with there, and the first
    node that it is connected with."""

    def links(rows: pa.Table) -> pa.RecordBatch:
        node, side, copies = (rows.column(c).to_numpy() for c in ("node", "side", "copies"))
        vectors = _unit(matrix(rows.column("embedding")))
        cross = rows.column("cross")[0].as_py()
        count, bits = np.zeros(len(node), np.int64), []
        for begin in range(0, len(node), 256):
            part = np.arange(begin, min(begin + 256, len(node)))
            linked = vectors[part] @ vectors.T >= min_cosine
            linked &= node[part, None] != node
            if cross:
                linked &= side[part, None] != side
            count[part] = linked @ copies
            bits.append(np.packbits(linked, axis=1))
        first = node[_joined(bits, len(node))]
        return pa.RecordBatch.from_arrays([pa.array(node), pa.array(count), pa.array(first)], ["node", "links", "first"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            block = batch.column("block").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(batch)]
            for begin, end in zip(cuts[:-1], cuts[1:]):
                if held and begin < end and held[0].column("block")[0].as_py() != block[begin]:
                    yield links(pa.Table.from_batches(held))
                    held = []
                if begin < end:
                    held.append(batch.slice(begin, end - begin))
        if held:
            yield links(pa.Table.from_batches(held))

    return run


def vector_copies(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Per row of ``vectors(vec_id, label, embedding)``: n_links, the other rows
    of its label at a cosine of ``min_cosine`` or more; component_id, the smallest
    id that can be reached over such links, its own included; and kept, true for
    the row with that id.

    Rows without an id or a label, and vectors that are null, empty or zero or
    hold null or non-finite numbers, have no links; vectors of different lengths
    neither.  Equal rows are linked.  Rows that share an id but not the vector
    count as one with several vectors and get the links of all of them.
    """
    rows = vectors.select("vec_id", F.xxhash64("label").alias("label_key"), "label", "embedding")
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & all_finite("embedding") & F.expr("exists(embedding, x -> x <> 0)")
    good = rows.where(usable).select("vec_id", F.col("label_key").alias("label"), "embedding")

    # Equal vectors are compared once.
    key = F.xxhash64("label", "embedding")
    repeated = good.groupBy(key.alias("twin")).count().where("count > 1")
    single, twins = split(good, key, written(sieve(repeated, "twin"), "vector-copies"))
    groups = twins.groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    groups = written(groups, "vector-copies")
    single = single.select("label", "embedding", F.col("vec_id").alias("node"), F.lit(1).cast("long").alias("copies"))
    distinct = written(single.unionByName(groups), "vector-copies")

    places = distinct.select("node", "label", "embedding").mapInArrow(_places, "cell long, node long, rounded binary")
    candidates = places.repartition("cell").sortWithinPartitions("cell", "node").mapInArrow(_candidates(min_cosine), "a long, b long")
    families = components(candidates)
    parts = families.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("parts"))
    side = F.pmod(F.xxhash64("node"), F.col("parts"))
    members = (
        families.join(parts, "root")
        .select("node", "root", side.alias("side"), F.explode(F.expr("sequence(0L, parts - 1)")).alias("other"))
        .select("node", "side", F.expr("side <> other").alias("cross"), F.xxhash64("root", F.least("side", "other"), F.greatest("side", "other")).alias("block"))
    )
    found = written(
        distinct.select("node", "copies", "embedding")
        .join(members, "node")
        .repartition("block")
        .sortWithinPartitions("block", "node")
        .mapInArrow(_compare(min_cosine), "node long, links long, first long"),
        "vector-copies",
    )
    linked = found.groupBy("node").agg(F.sum("links").alias("links"))
    linked = linked.join(components(found.select(F.col("node").alias("a"), F.col("first").alias("b"))), "node", "left")

    alone = rows.where(~usable).select("vec_id", F.lit(None).cast("long").alias("node"), F.lit(1).cast("long").alias("copies"))
    named = distinct.where("copies = 1").select(F.col("node").alias("vec_id"), "node", "copies")
    named = named.unionByName(join_groups(twins, groups, ["label", "embedding"], "copies").where("copies > 1").select("vec_id", "node", "copies"))
    return named.unionByName(alone).join(linked, "node", "left").select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "node", "vec_id").alias("component_id"),
    ).withColumn("kept", F.expr("vec_id <=> component_id"))
