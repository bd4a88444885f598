"""Passages that occur, perhaps slightly changed, in more than one document.

1. Half of the short word k-mers of a document, chosen by their hashes, are its
   seeds; documents that share a passage choose the same ones.  Some long
   k-mers are seeds too: any equal run of MIN_WORDS words has one in common.
2. A seed's places are matched with those in its first documents.
3. Matches of two documents on one diagonal form runs, and runs that follow each
   other in both documents are chained.
4. Chains are aligned word by word and cut where the texts differ.
5. Crowded seeds have places that step 2 left out.  Where two of them stand half
   a passage apart, outside the passages found so far, they are looked up
   together in all earlier documents, and steps 3 and 4 follow again.  A run of
   one word over and over is looked up with the words beside it: alone it is no
   passage, unless it has MIN_WORDS, and then one earlier run is enough.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airstate.llm.staging import SIEVE_SLOTS, with_ids, written
from airstate.llm.wordhash import mix, run_hashes, text_slices, word_hashes, word_spans

#: Words that a passage has at least, and the share of them that must be equal.
MIN_WORDS, MIN_EQUAL = 50, 0.8
#: Words of a short seed.
SEED = 4
#: Long k-mers of a window, of which one is a seed, and their words.
WINDOW = 12
LONG_SEED = MIN_WORDS - WINDOW + 1
#: Documents of a seed that are all matched with each other at once; later ones
#: are matched with the first.  Places of a seed in an earlier document that count
#: then.  A seed with more of either is crowded.
HOLDERS, PLACES = 8, 4
#: Words from one crowded seed to another that is looked up together with it.
APART = MIN_WORDS // 2
#: Words from the first to the last seed of the fewest equal words of a passage.
LEAST_SPAN = round(MIN_EQUAL * MIN_WORDS) - SEED
#: Words of the shortest run of one word that is looked up, and of those beside it
#: that its passage may need.
LEAST_RUN = APART + SEED
BESIDE = MIN_WORDS - LEAST_RUN
#: Cost, in words, of each word by which a chain moves on without a seed.
GAP = 0.1
#: Words around a chain into which its passages may extend.
MARGIN = 50
#: Words up to which the two texts of a single run are aligned together with others.
SHORT_RUN = 512


def _of_windows(choose: np.ufunc, values: np.ndarray) -> np.ndarray:
    """The smallest or largest value of every WINDOW neighbours."""
    width = 1
    while width < WINDOW:
        step = min(width, WINDOW - width)
        values = choose(values[:-step], values[step:])
        width += step
    return values


def seeds_of(words: np.ndarray, bounds: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Seeds of a text, odd short ones and even long ones, with the number of
    their first word; or of several texts, which begin and end at ``bounds``."""
    bounds = np.array([0, len(words)]) if bounds is None else bounds
    if len(words) < MIN_WORDS:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    sizes = np.diff(bounds)
    left = np.repeat(np.where(sizes < MIN_WORDS, 0, bounds[1:]), sizes) - np.arange(len(words))
    short, long = run_hashes(words, SEED), run_hashes(words, LONG_SEED)
    at = np.flatnonzero((short & np.uint64(1) != 0) & (left[: len(short)] >= SEED))
    # No window reaches from one text into the next: zeros stand between them.
    whole = left[: len(long)] >= LONG_SEED
    long = np.where(whole, long, np.uint64(0))
    # The smallest of a window is the largest of the minima around it.
    minima = np.pad(_of_windows(np.minimum, long), WINDOW - 1)
    long_at = np.flatnonzero(whole & (long == _of_windows(np.maximum, minima)))
    return np.concatenate([short[at], long[long_at] & ~np.uint64(1)]), np.concatenate([at, long_at])


def _slice_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of texts: the first row, the words, and where each text's begin."""
    for first, data, offsets in text_slices(texts):
        starts, ends, bounds = word_spans(data, offsets)
        yield first, word_hashes(data, starts, ends), bounds


def _text_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    for first, words, bounds in _slice_words(texts):
        for row in range(len(bounds) - 1):
            yield first + row, words[bounds[row] : bounds[row + 1]]


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for first, words, bounds in _slice_words(batch.column(1)):
            seeds, at = seeds_of(words, bounds)
            row = np.searchsorted(bounds, at, "right") - 1
            columns = [seeds.view(np.int64), ids[first + row], (at - bounds[row]).astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["seed", "doc_id", "at"])


def _number_in(group: np.ndarray, step: np.ndarray) -> np.ndarray:
    """Steps since the first row of each group; both arrays mark first rows."""
    total = np.cumsum(step)
    return total - total[np.maximum.accumulate(np.where(group, np.arange(len(group)), 0))]


def _matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Matches of places sorted by seed, document and place.  Of a seed that goes
    on in the next batch, only the places that later ones are matched with are held.
    A crowded short seed is a row too: it stands for the other document, at -1."""
    held = np.zeros((3, 0), np.int64)
    for batch in batches:
        if not len(batch):
            continue
        new = np.stack([batch.column(i).to_numpy().astype(np.int64) for i in range(3)])
        rows = np.concatenate([held, new], axis=1)
        seed, doc, at = rows
        first = np.append(True, seed[1:] != seed[:-1])
        first_of_doc = first | np.append(True, doc[1:] != doc[:-1])
        rank = _number_in(first, first_of_doc)
        number = _number_in(first_of_doc, np.ones(len(seed), np.int64))
        kept = np.flatnonzero((rank < HOLDERS) & (number < PLACES))
        starts = np.maximum.accumulate(np.where(first, np.arange(len(seed)), 0))
        own = np.maximum.accumulate(np.where(first_of_doc, np.arange(len(seed)), 0))
        second = np.flatnonzero(first_of_doc & (rank == 1))
        ends = own.copy()
        late = np.flatnonzero(rank >= HOLDERS)
        ends[late] = second[np.searchsorted(second, late, "right") - 1]
        begin, end = np.searchsorted(kept, starts), np.searchsorted(kept, ends)
        begin[: held.shape[1]] = end[: held.shape[1]]
        counts = end - begin
        one = np.repeat(np.arange(len(seed)), counts)
        other = kept[np.arange(len(one)) - np.repeat(np.cumsum(counts) - counts, counts) + begin[one]]
        # Places of long seeds are marked: they are inverted.
        columns = [doc[one], doc[other], np.where(seed[one] & 1, at[one], ~at[one]), at[other]]
        # Places left out: of later documents, and of one that another follows.
        last_rank = rank[np.append(np.flatnonzero(first)[1:], len(seed)) - 1][np.cumsum(first) - 1]
        left_out = np.flatnonzero((seed & 1 != 0) & ((rank >= HOLDERS) | ((number >= PLACES) & (rank < last_rank))))
        left_out = left_out[np.unique(seed[left_out], return_index=True)[1]]
        crowded = doc[left_out], seed[left_out], at[left_out], np.full(len(left_out), -1)
        columns = [np.append(c, more) for c, more in zip(columns, crowded)]
        columns[2:] = [c.astype(np.int32) for c in columns[2:]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "other_id", "at", "other_at"])
        # One place more tells that a document has places left out.
        held = rows[:, (np.arange(len(seed)) >= starts[-1]) & (rank < HOLDERS) & (number <= PLACES)]


def runs_of(matches: np.ndarray) -> np.ndarray:
    """Runs of matches (doc, other, x, y) that lie on one diagonal less than
    MIN_WORDS apart: doc, other, x, y, words, and whether the matches alone prove
    that the run is a passage; by document."""
    doc, other, x, y = matches
    order = np.lexsort((x, y - x, other, doc))
    doc, other, x, y = matches[:, order]
    new = np.ones(len(x), bool)
    same = (doc[1:] == doc[:-1]) & (other[1:] == other[:-1]) & (y[1:] - x[1:] == y[:-1] - x[:-1])
    new[1:] = ~same | (x[1:] - x[:-1] >= MIN_WORDS)
    at = np.flatnonzero(new)
    last = np.append(at[1:], len(x)) - 1
    # Words from each match to the next, and those of them that it covers.
    step = np.append(x[1:] - x[:-1], 0)
    step[last] = SEED
    covered = np.minimum(step, SEED)
    lead = np.append(0, np.cumsum(2 * covered - step))
    # The largest loss of lead within a run: align() cuts where it is too large.
    base = np.repeat(np.arange(len(at)) * (2 * step.sum() + 1), last - at + 1)
    fall = np.maximum.reduceat(np.maximum.accumulate(base + lead[:-1] + covered) - base - lead[1:], at)
    words = x[last] - x[at] + SEED
    proven = (words >= MIN_WORDS) & (np.add.reduceat(covered, at) >= MIN_EQUAL * words) & (fall < MIN_WORDS)
    return np.stack([doc[at], other[at], x[at], y[at], words, proven])


def needless(doc: np.ndarray, begin: np.ndarray, end: np.ndarray, proven: np.ndarray) -> np.ndarray:
    """Which stretches of documents lie within a proven one of the same document
    (of equal ones, the first stays).  ``proven`` has the numbers of stretches,
    begins and ends of the proven parts."""
    owner, inner_begin, inner_end = proven
    n = len(doc)
    docs, number = np.append(doc, doc[owner]), np.append(np.arange(n), owner)
    begins, ends = np.append(begin, inner_begin), np.append(end, inner_end)
    part = np.arange(len(docs)) >= n
    order = np.lexsort((part, number, -ends, begins, docs))
    base = np.cumsum(np.append(0, np.diff(docs[order]) != 0)) * (int(ends.max(initial=0)) + 1)
    reached = np.maximum.accumulate(base + np.where(part[order], ends[order], 0))
    inside = np.append(False, reached[:-1] >= (base + ends[order])[1:])
    out = np.zeros(len(docs), bool)
    out[order] = inside
    return out[:n]


def chains(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> list[list[int]]:
    """Chains of runs of ``n`` words from words ``x`` and ``y`` of two texts on,
    ascending in both.  A Fenwick tree over ``y`` holds the best chain that ends
    before it."""
    if len(x) == 1:
        return [[0]]
    order = np.lexsort((y, x)).tolist()
    values = np.unique(y)
    places = np.searchsorted(values, y).tolist()
    free = np.searchsorted(values, y + n - SEED, "right").tolist()
    xs, ys, ns = x.tolist(), y.tolist(), n.tolist()
    size = len(values)
    tree: list[tuple[float, int]] = [(float("-inf"), -1)] * (size + 1)
    score, before = [0.0] * len(xs), [-1] * len(xs)
    waiting: list[tuple[int, int]] = []
    for i in order:
        while waiting and waiting[0][0] < xs[i]:
            j = heapq.heappop(waiting)[1]
            entry, at = (score[j] + GAP * (xs[j] + ys[j] + 2 * ns[j]) / 2, j), free[j] + 1
            while at <= size:
                tree[at] = max(tree[at], entry)
                at += at & -at
        best, at = (float("-inf"), -1), places[i] + 1
        while at:
            best = max(best, tree[at])
            at -= at & -at
        gain = best[0] - GAP * (xs[i] + ys[i]) / 2
        score[i], before[i] = (ns[i] + gain, best[1]) if gain > 0 else (float(ns[i]), -1)
        heapq.heappush(waiting, (xs[i] + ns[i] - SEED, i))
    out, used = [], set()
    for i in sorted(order, key=lambda i: -score[i]):
        chain = []
        while i >= 0 and i not in used:
            used.add(i)
            chain.append(i)
            i = before[i]
        if chain:
            out.append(chain[::-1])
    return out


def _with_ends(matches: np.ndarray) -> np.ndarray:
    """Matches of short seeds only: a long one, whose place is inverted, turns
    into those of its first and its last words."""
    long = matches[2] < 0
    first = np.where(long & (np.arange(4) == 2)[:, None], ~matches, matches)
    return np.concatenate([first, first[:, long] + np.array([[0], [0], [LONG_SEED - SEED], [LONG_SEED - SEED]])], axis=1)


def _whole_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The four columns of batches sorted by document, the first one, cut only
    between documents."""
    held: list[np.ndarray] = []
    for batch in batches:
        if not len(batch):
            continue
        held.append(np.stack([batch.column(i).to_numpy().astype(np.int64) for i in range(4)]))
        if held[0][0, 0] == held[-1][0, -1]:
            continue
        rows = np.concatenate(held, axis=1)
        last = int(np.searchsorted(rows[0], rows[0, -1]))
        held = [rows[:, last:]]
        yield rows[:, :last]
    if held:
        yield np.concatenate(held, axis=1)


def _chain_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chain the matches of a partition, sorted by document.  Chains
    within a proven passage of the same document are left out.  Crowded seeds are
    passed on, with no chain."""
    names = ["doc_id", "begin", "end", "other_id", "other_begin", "other_end", "xs", "ys", "ns"]

    def rows(matches: np.ndarray) -> list[tuple]:
        found, cores, proofs = [], [], []
        if not matches.shape[1]:
            return found
        runs = runs_of(_with_ends(matches))
        cuts = np.flatnonzero((np.diff(runs[:2], axis=1) != 0).any(axis=0)) + 1
        bounds = np.concatenate([[0], cuts, [runs.shape[1]]])
        # One match, or several that share words, is far more often a common
        # phrase than a passage.
        several = (np.diff(bounds) > 1) | (runs[4][bounds[:-1]] >= 2 * SEED)
        for begin, end in zip(bounds[:-1][several].tolist(), bounds[1:][several].tolist()):
            doc, other, x, y, n, proven = runs[:, begin:end]
            for chain in chains(x, y, n):
                if x[chain[-1]] + n[chain[-1]] - x[chain[0]] >= 2 * SEED:
                    xs, ys, ns = x[chain], y[chain], n[chain]
                    ends = (int(doc[0]), int(max(0, xs[0] - MARGIN)), int(xs[-1] + ns[-1] + MARGIN))
                    others = (int(other[0]), int(max(0, ys[0] - MARGIN)), int(ys[-1] + ns[-1] + MARGIN))
                    proofs += [(len(found), x[i], x[i] + n[i]) for i in chain if proven[i]]
                    cores.append((doc[0], xs[0], xs[-1] + ns[-1]))
                    found.append((*ends, *others, xs.tolist(), ys.tolist(), ns.tolist()))
        drop = needless(*np.array(cores, np.int64).reshape(-1, 3).T, np.array(proofs, np.int64).reshape(-1, 3).T)
        return [row for row, dropped in zip(found, drop.tolist()) if not dropped]

    def batch_of(found: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64()] * 6 + [pa.list_(pa.int64())] * 3
        columns = zip(*found) if found else [[]] * 9
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    for matches in _whole_documents(batches):
        crowded = matches[3] < 0
        seeds = [(doc, -1, -1, seed, -1, -1, None, None, None) for doc, seed in matches[:2, crowded].T.tolist()]
        yield batch_of(rows(matches[:, ~crowded]) + seeds)


def _path(a: np.ndarray, b: np.ndarray, xs: list[int], ys: list[int], ns: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The alignment of two texts along a chain: places in both, and the loss of
    each step: 0 for equal words, 2 for different ones, 1 for a word that only
    one text has."""
    back = min(xs[0], ys[0])
    x, y = xs[0] - back, ys[0] - back
    px, py, loss = [], [], []

    def go(n: int) -> None:
        px.append(np.arange(x, x + n))
        py.append(np.arange(y, y + n))
        loss.append(np.where(a[x : x + n] == b[y : y + n], 0, 2))

    for i in range(1, len(xs)):
        end_x, end_y = max(x, xs[i - 1] + ns[i - 1]), max(y, ys[i - 1] + ns[i - 1])
        over = max(0, end_x - xs[i], end_y - ys[i])
        to_x, to_y = xs[i] + over, ys[i] + over
        room = min(to_x - end_x, to_y - end_y)
        # The change of diagonal goes where most words are equal.
        here = np.append(0, np.cumsum(a[end_x : end_x + room] == b[end_y : end_y + room]))
        there = np.append(0, np.cumsum(a[to_x - room : to_x] == b[to_y - room : to_y]))
        turn = int(np.argmax(here - there))
        go(end_x + turn - x)
        x, y = end_x + turn, end_y + turn
        next_x, next_y = to_x - room + turn, to_y - room + turn
        px.append(np.append(np.arange(x, next_x), np.full(next_y - y, next_x)))
        py.append(np.append(np.full(next_x - x, y), np.arange(y, next_y)))
        loss.append(np.ones(next_x - x + next_y - y, np.int64))
        x, y = next_x, next_y
    go(min(len(a) - x, len(b) - y))
    return np.concatenate(px), np.concatenate(py), np.concatenate(loss)


def _best(score: np.ndarray) -> tuple[int, int]:
    """The longest stretch with the largest sum."""
    total = np.append(0, np.cumsum(score))
    gain = total - np.minimum.accumulate(total)
    end = len(score) - int(np.argmax(gain[::-1]))
    return int(np.argmin(total[: end + 1])), end


def _longest(score: np.ndarray) -> tuple[int, int]:
    """The longest stretch whose sum isn't negative."""
    total = np.append(0, np.cumsum(score))
    begin = np.searchsorted(-np.minimum.accumulate(total), -total)
    end = int(np.argmax(np.arange(len(total)) - begin))
    return int(begin[end]), end


def align(a: np.ndarray, b: np.ndarray, xs: list[int], ys: list[int], ns: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Passages along a chain: (begin, end) in each text, and the words that are
    equal.  They begin and end with equal words, and none runs across MIN_WORDS
    different ones."""
    px, py, loss = _path(a, b, xs, ys, ns)
    equal = loss == 0
    near = np.where(equal, 2, -loss)
    share = np.where(equal, 2 - 2 * MIN_EQUAL, -MIN_EQUAL * loss) * 10
    strict = np.where(equal, 2 - 2 * MIN_EQUAL, -2 * MIN_EQUAL) * 10
    share, strict = np.rint(share).astype(np.int64), np.rint(strict).astype(np.int64)
    out, parts = [], [(0, len(loss))]
    while parts:
        low, high = parts.pop()
        if equal[low:high].sum() < MIN_EQUAL * MIN_WORDS:
            continue
        for search, score in ((_best, near), (_longest, share), (_longest, strict)):
            begin, end = search(score[low:high])
            there = low + begin + np.flatnonzero(equal[low + begin : low + end])
            if not len(there):
                continue
            begin, end = int(there[0]), int(there[-1]) + 1
            worst, over = _best(-near[begin:end])
            if -near[begin + worst : begin + over].sum() >= 2 * MIN_WORDS:
                parts += [(low, begin + worst), (begin + worst, begin + over), (begin + over, high)]
                break
            x0, x1, y0, y1 = int(px[begin]), int(px[end - 1]) + 1, int(py[begin]), int(py[end - 1]) + 1
            if x1 - x0 >= MIN_WORDS and len(there) >= MIN_EQUAL * max(x1 - x0, y1 - y0):
                out.append((x0, x1, y0, y1, len(there)))
                parts += [(low, begin), (end, high)]
                break
    return sorted(out)


def shared_passages(docs: DataFrame) -> DataFrame:
    """Passages of ``docs(doc_id, text)`` of MIN_WORDS or more that also occur in
    another document: doc_id, first_word, n_words, and the same of the other
    document, with the number of equal words.

    Of the documents that hold a passage, all but the first are listed, each
    with an earlier one, and with every place where they hold it.  Rows without
    an id or a text take no part."""
    docs = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    seeds = docs.mapInArrow(_seeds, "seed long, doc_id long, at int")
    matches = seeds.repartition("seed").sortWithinPartitions("seed", "doc_id", "at").mapInArrow(_matches, _MATCH)
    found = _chained(matches)
    listed = written(_outermost(_aligned(docs, found.where("begin >= 0"))), "passages")
    crowded = _bitmap(found.where("begin < 0").select("other_id"))
    if not crowded.any():
        return listed
    more = _chained(_far_matches(docs, listed, crowded))
    return _outermost(listed.unionByName(_aligned(docs, more)))


_MATCH = "doc_id long, other_id long, at int, other_at int"


def _chained(matches: DataFrame) -> DataFrame:
    return written(
        matches.repartition("doc_id").sortWithinPartitions("doc_id").mapInArrow(
            _chain_rows,
            """doc_id long, begin long, end long, other_id long, other_begin long, other_end long,
            xs array<long>, ys array<long>, ns array<long>""",
        ),
        "passages",
    )


def _aligned(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The passages along chains."""
    ranges = found.select("doc_id", "begin", "end").unionByName(
        found.select(F.col("other_id").alias("doc_id"), F.col("other_begin").alias("begin"), F.col("other_end").alias("end"))
    )
    ranges = ranges.groupBy("doc_id").agg(F.collect_set(F.struct("begin", "end")).alias("ranges"))
    pieces = written(with_ids(docs, ranges).select("doc_id", "text", "ranges").mapInArrow(
        _cut, "doc_id long, begin long, end long, words binary"
    ), "passages")
    others = pieces.toDF("other_id", "other_begin", "other_end", "other_words")
    pairs = found.join(pieces, ["doc_id", "begin", "end"]).join(others, ["other_id", "other_begin", "other_end"])
    columns = ["doc_id", "begin", "other_id", "other_begin", "xs", "ys", "ns", "words", "other_words"]
    return pairs.select(columns).mapInArrow(
        _align_rows,
        "doc_id long, first_word long, n_words long, other_id long, other_first_word long, other_n_words long, equal_words long",
    )


def _outermost(passages: DataFrame) -> DataFrame:
    """Leave out passages inside another one of the same document: they add
    nothing to it."""
    earlier = Window.partitionBy("doc_id").orderBy("first_word", F.desc("n_words"), "other_id", F.desc("equal_words"), "other_first_word")
    reached = F.max(F.col("first_word") + F.col("n_words")).over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    return passages.withColumn("reached", reached).where("reached is null or first_word + n_words > reached").drop("reached")


def _bitmap(hashes: DataFrame) -> np.ndarray:
    """A bitmap, of a fixed size, of the hashes in the only column."""
    slot = F.shiftrightunsigned(hashes[0], 1).bitwiseAND(F.lit(SIEVE_SLOTS - 1)) + 1
    blocks = hashes.groupBy(F.bitmap_bucket_number(slot).alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")
    )
    out = np.zeros((SIEVE_SLOTS >> 15, 1 << 12), np.uint8)
    for block, bits in blocks.toLocalIterator():
        out[block - 1] = np.frombuffer(bits, np.uint8)
    return out.ravel()


def _in_bitmap(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may be in a bitmap; all that are in it are among them."""
    slot = (hashes.view(np.uint64) >> np.uint64(1)) & np.uint64(SIEVE_SLOTS - 1)
    return (bitmap[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 != 0


def _far_matches(docs: DataFrame, listed: DataFrame, crowded: np.ndarray) -> DataFrame:
    """Matches of crowded seeds that ``listed`` passages leave open, with every
    earlier document that has the same two seeds half a passage apart."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, words, bounds in _slice_words(batch.column(1)):
                seeds, at = seeds_of(words, bounds)
                kept = (seeds & np.uint64(1) != 0) & _in_bitmap(crowded, seeds)
                seeds, at = seeds[kept], at[kept]
                beside, there, kind = beside_runs(words, bounds, seeds, at)
                seeds, at = np.append(seeds, beside), np.append(at, there)
                row = np.searchsorted(bounds, at, "right") - 1
                columns = [ids[first + row], (at - bounds[row]).astype(np.int32), seeds.view(np.int64)]
                columns.append(np.append(np.zeros(len(seeds) - len(kind), np.int32), kind).astype(np.int32))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "at", "seed", "n_words"])

    def pairs(wanted: np.ndarray | None) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in _whole_documents(batches):
                doc, both, at, to, kind, is_open = far_pairs(*rows)
                if wanted is None:
                    # Two pairs of one seed meet, unless both lie within runs of one word.
                    kept, mixed = np.flatnonzero(is_open & (kind != ENOUGH_RUN)), np.flatnonzero(is_open & (kind == MIXED))
                    both, kept = np.append(both[kept], ~both[mixed]), np.append(kept, mixed)
                else:
                    both = np.where(kind == WITHIN_RUN, ~both, both)
                    kept = np.flatnonzero(_in_bitmap(wanted, both) & (kind < PASSAGE_RUN))
                    both = both[kept]
                columns = [both, doc[kept], at[kept].astype(np.int32), to[kept].astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["seeds", "doc_id", "at", "to"])

        return by_document.mapInArrow(run, "seeds long, doc_id long, at int, to int")

    found = listed.select("doc_id", F.col("first_word").cast("int").alias("at"), F.lit(0).cast("long").alias("seed"), F.col("n_words").cast("int"))
    rows = docs.mapInArrow(places, "doc_id long, at int, seed long, n_words int").unionByName(found)
    rows = written(rows, "passages")
    by_document = rows.repartition("doc_id").sortWithinPartitions("doc_id", "at")
    asked = written(pairs(None), "passages")
    # Long runs of one word are all alike, so one in the first document is enough.
    single = F.col("n_words") == -ENOUGH_RUN - SINGLE
    first = rows.where(single | (F.col("n_words") == -ENOUGH_RUN)).groupBy("seed", single.alias("single"))
    first = first.agg(F.min(F.struct("doc_id", "at")).alias("first"))
    first = first.select("seed", "first.*", F.col("first.at") + F.when(F.col("single"), 0).otherwise(APART))
    others = pairs(_bitmap(asked.select("seeds"))).union(first).toDF("seeds", "other_id", "other_at", "other_to")
    both = F.array(F.struct("at", "other_at"), F.struct(F.col("to").alias("at"), F.col("other_to").alias("other_at")))
    return asked.join(others, "seeds").where("other_id < doc_id").select("doc_id", "other_id", F.inline(both))


#: Kinds of pairs of seeds: of two seeds; of one seed, with other words between its
#: places; of one within a run of one word; the same with a word beside the run; and
#: the same in a run that is a passage, or that is enough for one.
TWO_SEEDS, MIXED, WITHIN_RUN, WITH_BESIDE, PASSAGE_RUN, ENOUGH_RUN = range(6)
#: Added to a kind if there is only one seed.
SINGLE = 8


def beside_runs(words: np.ndarray, bounds: np.ndarray, seeds: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What to look up for runs of one word: a hash, a place and the kind, negated.
    ``at`` are the ascending places of ``seeds``.

    Either end of a run is hashed with each word beside it.  At that end stands a
    pair of seeds.  At the other one, or where a passage of MIN_WORDS would end if
    the run goes on, stands one SINGLE seed: runs may differ in length."""
    new = np.ones(len(at) + 1, bool)
    new[1:-1] = (seeds[1:] != seeds[:-1]) | (at[1:] != at[:-1] + 1)
    edges = np.flatnonzero(new)
    begin, end, seed = at[edges[:-1]], at[edges[1:] - 1] + SEED, seeds[edges[:-1]]
    kept = end - begin >= LEAST_RUN
    begin, end, seed = begin[kept], end[kept], seed[kept]
    size, text = end - begin, np.searchsorted(bounds, begin, "right") - 1
    out = []

    def add(kind: int, number: int, seed: np.ndarray, place: np.ndarray, word: np.ndarray | int = 0) -> None:
        kind += SINGLE * (number % 2)
        out.append((mix(mix(seed + np.uint64(number)) + np.asarray(word, np.uint64)), place, np.full(len(place), -kind)))

    for step in range(1, BESIDE + 1):
        far = np.minimum(size, MIN_WORDS - step)
        before = begin - step, (begin, begin + far - SEED)
        after = end - 1 + step, (end - LEAST_RUN, end - far)
        for side, (word, places) in enumerate((before, after)):
            there = (word >= bounds[text]) & (word < bounds[text + 1])
            for away, place in enumerate(places):
                add(WITH_BESIDE, 4 * step + 2 * side + away, seed[there], place[there], words[word[there]])
    # A run of MIN_WORDS is looked up in parts of that size, the last one from its end.
    long = np.flatnonzero(size >= MIN_WORDS)
    counts = (size[long] - MIN_WORDS) // APART + 1
    one = np.repeat(long, counts)
    part = begin[one] + APART * (np.arange(len(one)) - np.repeat(np.cumsum(counts) - counts, counts))
    looked_up = (one, part), (one, part + MIN_WORDS - SEED), (long, end[long] - LEAST_RUN), (long, end[long] - MIN_WORDS)
    for level, least in enumerate((MIN_EQUAL * MIN_WORDS, MIN_WORDS)):
        enough = size >= least
        for number, ((run, place), other) in enumerate(zip(looked_up, (begin, end - SEED, end - LEAST_RUN, begin))):
            add(PASSAGE_RUN, 4 * level + number, seed[run], place)
            add(ENOUGH_RUN, 4 * level + number, seed[enough], other[enough])
    return tuple(np.concatenate(c) for c in zip(*out))


def far_pairs(doc: np.ndarray, at: np.ndarray, seed: np.ndarray, n_words: np.ndarray) -> tuple[np.ndarray, ...]:
    """Pairs of seeds of a document that stand APART words or more from each other,
    but within MIN_WORDS: document, hash of both, their places, their kind, and
    whether no passage of the document has both.  Rows with ``n_words`` are passages,
    or ``beside_runs`` if it is negative, others seeds; they are sorted by document
    and place."""
    # A passage that reaches less than a chain's least words further isn't sought.
    edge = 2 * SEED
    width = int((at + n_words).max()) + 2 * (MIN_WORDS + edge)
    place = np.cumsum(np.append(0, np.diff(doc) != 0)) * width + at
    listed = n_words > 0
    begin = np.append(-width, place[listed] - edge)
    reached = np.maximum.accumulate(np.append(-width, (place + n_words)[listed] + edge))
    beside = n_words < 0
    single, more_kinds = np.divmod(-n_words[beside], SINGLE)
    more = doc[beside], seed[beside], at[beside], at[beside] + APART * (1 - single), more_kinds, place[beside]
    doc, at, seed, place = (c[n_words == 0] for c in (doc, at, seed, place))
    # Places of a seed that follow each other are a run of one word.
    order = np.lexsort((place, seed))
    new = np.append(True, (np.diff(seed[order]) != 0) | (np.diff(place[order]) != 1))[: len(order)]
    run = np.zeros(len(order), np.int64)
    run[order] = np.cumsum(new)
    kept = _without_repeats(seed, place)
    doc, at, seed, place, run = (c[kept] for c in (doc, at, seed, place, run))
    first, last = np.searchsorted(place, place + APART), np.searchsorted(place, place + MIN_WORDS - SEED, "right")
    counts = last - first
    one = np.repeat(np.arange(len(place)), counts)
    two = np.arange(len(one)) - np.repeat(np.cumsum(counts) - counts, counts) + first[one]
    both = mix(mix(seed[one].view(np.uint64)) + seed[two].view(np.uint64)).view(np.int64)
    kind = np.where(run[one] == run[two], WITHIN_RUN, np.where(seed[one] == seed[two], MIXED, TWO_SEEDS))
    columns = [np.append(*c) for c in zip((doc[one], both, at[one], at[two], kind, place[one]), more)]
    place = columns.pop()
    inside = reached[np.searchsorted(begin, place, "right") - 1] >= place + columns[3] - columns[2] + SEED
    return *columns, ~inside


def _without_repeats(seed: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Where the same few words are repeated over and over, a seed has one place
    every APART words, and every LEAST_SPAN, counted from both ends."""
    order = np.lexsort((place, seed))
    seed, place = seed[order], place[order]
    new = np.ones(len(seed) + 1, bool)
    new[1:-1] = (seed[1:] != seed[:-1]) | (place[1:] - place[:-1] > WINDOW)
    at = np.flatnonzero(new)
    sizes = np.diff(at)
    from_first = place - np.repeat(place[at[:-1]], sizes)
    from_last = np.repeat(place[at[1:] - 1], sizes) - place
    kept = new[:-1] | new[1:]
    for step in (APART, LEAST_SPAN):
        kept[1:] |= from_first[1:] // step != from_first[:-1] // step
        kept[:-1] |= from_last[:-1] // step != from_last[1:] // step
    return np.sort(order[kept])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, words in _text_words(batch.column("text")):
            ranges = batch.column("ranges")[row].as_py()
            begin, end = [r["begin"] for r in ranges], [r["end"] for r in ranges]
            # Half of each hash tells the words of two passages apart.
            words = words.astype(np.uint32)
            cut = [words[b:e].tobytes() for b, e in zip(begin, end)]
            ids = [batch.column("doc_id")[row].as_py()] * len(cut)
            columns = [pa.array(ids, pa.int64()), pa.array(begin, pa.int64()), pa.array(end, pa.int64()), pa.array(cut, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "begin", "end", "words"])


def align_runs(equal: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``align`` for many chains of one run each.  A row of ``equal`` tells which
    of the ``n`` words of two texts on the run's diagonal are equal.  Returns the
    begin, end and equal words of each row's passage (0 words: it has none), and
    which rows may have several, and so need ``align``."""
    width, enough = equal.shape[1], MIN_EQUAL * MIN_WORDS
    at = np.arange(width + 1)
    counts = np.pad(np.cumsum(equal, axis=1), ((0, 0), (1, 0)))
    found, several = np.zeros((3, len(equal)), np.int64), np.zeros(len(equal), bool)
    rows = np.flatnonzero(counts[:, -1] >= enough)
    for search in (_best_of_rows, _longest_of_rows):
        same, count = equal[rows], counts[rows]
        begin, end = search(count, n[rows])
        inside = same & (at[:-1] >= begin[:, None]) & (at[:-1] < end[:, None])
        begin, end = np.argmax(inside, axis=1), width - np.argmax(inside[:, ::-1], axis=1)
        words, length = inside.sum(axis=1), end - begin
        passage = (length >= MIN_WORDS) & (words >= MIN_EQUAL * length)
        each = np.arange(len(rows))
        around = np.maximum(count[each, begin], count[:, -1] - count[each, end])
        unsure = (length - words >= MIN_WORDS) | (passage & (around >= enough))
        several[rows[unsure]] = True
        passage &= ~unsure
        found[:, rows[passage]] = begin[passage], end[passage], words[passage]
        rows = rows[~passage & ~unsure]
        if not len(rows):
            break
    return *found, several


def _best_of_rows(count: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``_best`` of each row, given the equal words before each place."""
    at = np.arange(count.shape[1])
    total = 2 * count - at
    gain = total - np.minimum.accumulate(total, axis=1)
    end = at[-1] - np.argmax(gain[:, ::-1], axis=1)
    return np.argmin(np.where(at <= end[:, None], total, len(at)), axis=1), end


def _longest_of_rows(count: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``_longest`` of each row: the longest stretch with enough equal words."""
    at, each = np.arange(count.shape[1]), np.arange(len(count))
    gain, loss = round(20 - 20 * MIN_EQUAL), round(20 * MIN_EQUAL)
    total = gain * count - loss * (at - count)
    # One search for all rows: each has a range of values of its own.
    base = each[:, None] * ((gain + loss) * len(at))
    low = base - np.minimum.accumulate(total, axis=1)
    begin = np.searchsorted(low.ravel(), (base - total).ravel()).reshape(total.shape) - each[:, None] * len(at)
    end = np.argmax(np.where(at <= n[:, None], at - begin, -1), axis=1)
    return begin[each, end], end


def _flat_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words of a column, and where those of each row begin and end."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] // 4
    return np.frombuffer(data, np.uint32, offsets[-1]), offsets[:-1], offsets[1:]


def _align_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "first_word", "n_words", "other_id", "other_first_word", "other_n_words", "equal_words"]
    for batch in batches:
        if not len(batch):
            continue
        doc, begin, other, other_begin = (batch.column(i).to_numpy() for i in range(4))
        xs, ys, ns = batch.columns[4:7]
        (a, a_begin, a_end), (b, b_begin, b_end) = map(_flat_words, batch.columns[7:])
        x, y = pc.list_element(xs, 0).to_numpy() - begin, pc.list_element(ys, 0).to_numpy() - other_begin
        x, y = x - np.minimum(x, y), y - np.minimum(x, y)
        n = np.minimum(a_end - a_begin - x, b_end - b_begin - y)
        together = (pc.list_value_length(xs).to_numpy() == 1) & (n <= SHORT_RUN)
        alone, out = [np.flatnonzero(~together)], []
        rows = np.flatnonzero(together)
        rows = rows[np.argsort(n[rows], kind="stable")]
        for first in range(0, len(rows), 512):
            part = rows[first : first + 512]
            at = np.minimum(np.arange(n[part[-1]]), n[part, None] - 1)
            equal = a[(a_begin + x)[part, None] + at] == b[(b_begin + y)[part, None] + at]
            equal &= np.arange(equal.shape[1]) < n[part, None]
            low, high, words, several = align_runs(equal, n[part])
            alone.append(part[several])
            kept = np.flatnonzero(words)
            part, low, length, words = part[kept], low[kept], (high - low)[kept], words[kept]
            out.append([doc[part], (begin + x)[part] + low, length, other[part], (other_begin + y)[part] + low, length, words])
        for i in np.concatenate(alone).tolist():
            places = [v - begin[i] for v in xs[i].as_py()], [v - other_begin[i] for v in ys[i].as_py()]
            for x0, x1, y0, y1, words in align(a[a_begin[i] : a_end[i]], b[b_begin[i] : b_end[i]], *places, ns[i].as_py()):
                out.append([[v] for v in (doc[i], begin[i] + x0, x1 - x0, other[i], other_begin[i] + y0, y1 - y0, words)])
        columns = [np.concatenate(c) for c in zip(*out)] if out else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)
