"""Byte-pair encoding with a tokenizer file of the ``tokenizers`` library.

Encodes as that library does for files that lower-case text, split it by a
pattern and mark word ends.  The distinct words of a whole buffer are encoded
together: an index maps each mergeable pair to all its positions, and merges
are applied in ascending rank, each to all positions at once.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstate.llm.staging import map_batches

#: Text or token ids handled together, in bytes.
BUFFER_BYTES = 1 << 20
#: Words a task remembers before it starts afresh.
REMEMBERED_WORDS = 1 << 17


def load_tokenizer(path: str | None = None) -> dict:
    """The parsed tokenizer file, by default ``word_bpe_49k.json`` in the folder
    that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return json.load(file)


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class PairIndexEncoder:
    """Encodes words; remembers those it has seen."""

    def __init__(self, tokenizer: dict):
        model = tokenizer["model"]
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        characters = _byte_characters()
        self.inner = np.array([vocab[c] for c in characters], np.int64)
        self.final = np.array([vocab[c + suffix] for c in characters], np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.left = np.array([vocab[a] for a, _ in merges], np.int64)
        self.right = np.array([vocab[b] for _, b in merges], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        keys = self.left << 32 | self.right
        self.rank_of = np.argsort(keys, kind="stable")
        self.keys = keys[self.rank_of]
        pattern = next(p["pattern"]["Regex"] for p in tokenizer["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(pattern.replace(r"\s", r"\p{White_Space}")).findall
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split if self.special else None
        self.known: dict[str, bytes] = {}

    def split(self, text: str) -> list[str]:
        """Words of a text; special tokens stay whole."""
        if self.cut and any(s in text for s in self.special):
            return [w for part in self.cut(text) for w in ([part] if part in self.special else self.split_plain(part))]
        return self.split_plain(text)

    def split_plain(self, text: str) -> list[str]:
        # Character by character, a capital sigma always becomes the medial one.
        return self.words(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def learn(self, words: set[str]) -> None:
        """Encode words not seen before."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        new = [w for w in words if w not in self.known]
        special = {w for w in new if w in self.special}
        new = [w for w in new if w not in special]
        self.known.update((w, np.array([self.special[w]], "<u4").tobytes()) for w in special)
        if new:
            ids, ends = self.encode_words([w.encode() for w in new])
            packed = ids.astype("<u4").tobytes()
            ends = (4 * ends).tolist()
            self.known.update((w, packed[a:b]) for w, a, b in zip(new, [0, *ends], ends))

    def ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of symbols, -1 if they never merge."""
        key = a << 32 | b
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (a >= 0) & (b >= 0), self.rank_of[at], -1)

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, one word after another, and where each word ends."""
        data = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum([len(w) for w in words])
        n = len(data)
        symbols = np.append(self.inner[data], -1)
        symbols[ends - 1] = self.final[data[ends - 1]]
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[ends - 1] = n
        before[np.append(0, ends[:-1])] = n

        positions: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add(ranks: np.ndarray, at: np.ndarray) -> None:
            there = ranks >= 0
            ranks, at = ranks[there], at[there]
            if not len(ranks):
                return
            order = np.argsort(ranks, kind="stable")
            ranks, at = ranks[order], at[order]
            cuts = np.flatnonzero(np.diff(ranks)) + 1
            firsts = ranks[np.append(0, cuts)].tolist()
            bounds = [0, *cuts.tolist(), len(at)]
            for k, rank in enumerate(firsts):
                if rank not in positions:
                    positions[rank] = []
                    heapq.heappush(active, rank)
                positions[rank].append(at[bounds[k] : bounds[k + 1]])

        add(self.ranks(symbols[:n], symbols[after[:n]]), np.arange(n))
        while active:
            rank = heapq.heappop(active)
            at = positions.pop(rank)
            at = at[0] if len(at) == 1 else np.unique(np.concatenate(at))
            a, b = self.left[rank], self.right[rank]
            at = at[(symbols[at] == a) & (symbols[after[at]] == b)]
            if a == b and len(at) > 1:
                at = _apart(at, after)
            if not len(at):
                continue
            gone = after[at]
            symbols[at], symbols[gone] = self.merged[rank], -1
            then = after[gone]
            after[at], before[then] = then, at
            left = before[at]
            pairs = np.concatenate([left, at])
            add(self.ranks(symbols[pairs], symbols[np.concatenate([at, then])]), pairs)
        kept = np.flatnonzero(symbols[:n] >= 0)
        return symbols[kept], np.searchsorted(kept, ends)


def _apart(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of overlapping pairs in runs like "aaa", the first, third and so on."""
    at = np.sort(at)
    kept, last = [], -1
    for i in at.tolist():
        if i != last:
            kept.append(i)
            last = int(after[i])
    return np.array(kept)


def _texts_of(tokenizer: dict) -> Callable[[bytes], str]:
    """A function that joins the tokens of packed ids by spaces, as the library
    does for a file that names no decoder."""
    vocab = tokenizer["model"]["vocab"] | {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
    tokens = [""] * (max(vocab.values()) + 1)
    for token, number in vocab.items():
        tokens[number] = token
    return lambda ids: " ".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode(docs: DataFrame, tokenizer: dict, text_column: str = "text", decoded: bool = False) -> DataFrame:
    """``docs`` with ``token_ids``: the ids of the whole text as packed
    little-endian 32-bit integers.  A null text has none.  With ``decoded``, also
    the text of that name that the ids stand for, from the same pass."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    added = {"token_ids": "binary"} | ({"decoded": "string"} if decoded else {})
    docs = docs.drop(*added)
    at = docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PairIndexEncoder(shared.value)
        text_of = _texts_of(shared.value)
        for batch in _buffers(batches, at):
            texts = [encoder.split(text.as_py() or "") for text in batch.column(at)]
            encoder.learn(set().union(*texts))
            ids = [b"".join(map(encoder.known.__getitem__, words)) for words in texts]
            del texts
            columns = [*batch.columns, pa.array(ids, pa.binary())]
            if decoded:
                columns.append(pa.array(map(text_of, ids), pa.string()))
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, *added])

    return map_batches(docs, run, added)


def _buffers(batches: Iterator[pa.RecordBatch], at: int) -> Iterator[pa.RecordBatch]:
    """Batches joined up to the buffer's size, and larger ones cut."""
    held, size = [], 0
    for batch in batches:
        step = max(1, int(len(batch) * BUFFER_BYTES / max(BUFFER_BYTES, batch.column(at).nbytes)))
        for begin in range(0, len(batch), step):
            held.append(batch.slice(begin, step))
            size += held[-1].column(at).nbytes
            if size >= BUFFER_BYTES:
                yield pa.concat_batches(held)
                held, size = [], 0
    if held:
        yield pa.concat_batches(held)


def decode(encoded: DataFrame, tokenizer: dict) -> DataFrame:
    """``encoded`` with ``decoded``, the text that its ``token_ids`` stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer)
    at = encoded.drop("decoded").columns.index("token_ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_of = _texts_of(shared.value)
        for batch in _buffers(batches, at):
            texts = [text_of(ids.as_buffer() or b"") for ids in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    return map_batches(encoded.drop("decoded"), run, {"decoded": "string"})


def token_report(docs: DataFrame, tokenizer: dict) -> DataFrame:
    """Per document: the number of tokens, and digests of the packed ids and of
    the text that they decode to."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    decoded = encode(texts, tokenizer, decoded=True)
    return decoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
