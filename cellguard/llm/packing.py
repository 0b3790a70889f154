"""Pack documents into fixed-length training sequences with lexically close neighbours.

Documents are tokenized and dealt into shards of bounded size.  Each shard has
an inverted index over its documents with BM25 weights.  A seed document opens a
sequence; the index returns the unused documents closest to it, and those that
fit go in whole.  When none fits, the closest one is cut and its rest stays
available, so sequences are full.  What is left when a partition ends goes into
sequences whose lengths are powers of two, which need no padding.

A shard is a run of consecutive documents of one input split, so no shuffle is
needed, memory is bounded by ``shard_tokens``, and a task that is run again on
its split packs the same sequences.

Odd input: a null or empty text is packed as its end token alone; a text longer
than a sequence fills several; null ids and repeated rows are packed like any
other row; an empty table gives no sequence.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SEQUENCE_BITS = 36
_KNOWN_WORDS = 900_000
_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


class WordTokenizer(dict):
    """Token ids of texts, for tokenizers that drop white space and part words from punctuation.

    No token of such a vocabulary spans white space, so the ids of a text are
    those of its words in order, and those of a word are its stem's and then its
    closing punctuation's.  The dictionary holds the ids of the words met so far,
    so a worker tokenizes each word once; it starts anew when it has grown large.
    """

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.merge, self.pieces = self.tokenizer.model.tokenize, self.tokenizer.pre_tokenizer.pre_tokenize_str
        # Special tokens of such vocabularies stand in angle brackets.
        self.special = [x.content.encode() for x in self.tokenizer.get_added_tokens_decoder().values()]
        alphabet = "A B C D E F G H I J K L M N O P Q R S T U V W X Y Z"
        self.lowers = self._ids(alphabet) == self._ids(alphabet.lower())

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def __missing__(self, word: bytes) -> bytes:
        """Tokenize a new word."""
        if self.lowers and word.isalpha() and word.islower():  # plain letters: only the merges are left to do
            ids = [t.id for t in self.merge(word.decode())]
        elif b"<" in word and any(x in word for x in self.special):
            ids = self._ids(word.decode())
        elif (stem := word.rstrip(_PUNCTUATION)) and len(stem) < len(word) and stem.decode()[-1].isalnum():
            found = self[word] = self[stem] + self[word[len(stem):]]
            return found
        else:
            text = self.tokenizer.normalizer.normalize_str(word.decode()) if self.tokenizer.normalizer else word.decode()
            ids = [t.id for piece, _ in self.pieces(text) for t in self.merge(piece)]
        found = self[word] = struct.pack(f"<{len(ids)}I", *ids)
        return found

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text, without special tokens, as little-endian uint32."""
        if len(self) > _KNOWN_WORDS:
            self.clear()
        out = []
        for text in texts:
            raw = (text or "").encode()
            # Special tokens are told apart by case, so a text that may hold one stays as it is.
            words = (raw.lower() if self.lowers and b"<|" not in raw else raw).split()
            out.append(np.frombuffer(b"".join(map(self.__getitem__, words)), dtype="<u4"))
        return out


_tokenizers: dict[str, WordTokenizer] = {}


class Shard:
    """Inverted index of a shard's documents; ``nearest`` ranks the unused ones by BM25."""

    def __init__(self, docs: list[np.ndarray], k1: float = 1.2, b: float = 0.75):
        sizes = np.array([len(x) for x in docs], dtype=np.float32)
        norm = k1 * (1 - b + b * sizes / max(1.0, float(sizes.mean())))
        terms, doc, weight = [], [], []
        for i, ids in enumerate(docs):
            t, n = np.unique(ids, return_counts=True)
            terms.append(t)
            doc.append(np.full(len(t), i, dtype=np.int32))
            weight.append((n * (k1 + 1) / (n + norm[i])).astype(np.float32))
        self.own = terms
        flat = np.concatenate(terms)
        order = np.argsort(flat, kind="stable")
        self.doc, self.weight = np.concatenate(doc)[order], np.concatenate(weight)[order]
        self.starts = np.searchsorted(flat[order], np.arange(int(flat.max()) + 2))
        self.found = found = np.diff(self.starts)
        self.weight *= np.repeat(np.log1p((len(docs) - found + 0.5) / (found + 0.5)).astype(np.float32), found)
        self.n = len(docs)
        # Terms that many documents hold also have a row with a weight for every document.  The
        # rows take at most eight times the room of the postings they stand for.
        common = np.flatnonzero(found * 8 > self.n)
        self.row = np.full(len(found), -1, dtype=np.int64)
        self.row[common] = np.arange(len(common))
        self.rows = np.zeros((len(common), self.n), dtype=np.float32)
        for row, t in zip(self.rows, common):
            a, z = self.starts[t], self.starts[t + 1]
            row[self.doc[a:z]] = self.weight[a:z]

    def nearest(self, seed: int, unused: np.ndarray) -> np.ndarray:
        """Unused documents in order of their score for all of the seed's terms, then by position."""
        terms = self.own[seed]
        row = self.row[terms]
        held = np.zeros(len(self.rows), dtype=np.float32)
        held[row[row >= 0]] = 1
        score = held @ self.rows
        rare = terms[(row < 0) & (self.found[terms] > 1)]  # a term that only one document holds finds no other
        if len(rare):
            sizes = self.found[rare]
            at = np.arange(int(sizes.sum())) + np.repeat(self.starts[rare] - (np.cumsum(sizes) - sizes), sizes)
            score += np.bincount(self.doc[at], self.weight[at], self.n).astype(np.float32)
        left = np.flatnonzero(unused)
        return left[np.argsort(-score[left], kind="stable")]


def pack_shard(docs: list[np.ndarray], length: int) -> tuple[list[list[tuple[int, int, int]]], list[tuple[int, int, int]]]:
    """Full sequences, and the pieces of the last one that isn't full.

    A piece is ``(document, start, length)`` by position in ``docs``.
    """
    full: list[list[tuple[int, int, int]]] = []
    start = np.zeros(len(docs), dtype=np.int64)
    for i, ids in enumerate(docs):
        while len(ids) - start[i] >= length:
            full.append([(i, int(start[i]), length)])
            start[i] += length
    left = np.array([len(x) for x in docs], dtype=np.int64) - start
    unused = left > 0
    index = Shard(docs)
    pieces: list[tuple[int, int, int]] = []
    seed = -1
    while True:
        # A document that was cut goes on first, then the next unused one.
        if seed < 0 or not unused[seed]:
            rest = np.flatnonzero(unused)
            if not len(rest):
                return full, pieces
            seed = int(rest[0])
        pieces, space = [(seed, int(start[seed]), int(left[seed]))], length - int(left[seed])
        unused[seed] = False
        if space:
            near = index.nearest(seed, unused)
            sizes = left[near]
            at = 0
            while space and at < len(near):
                fits = np.flatnonzero(sizes[at:] <= space)
                if not len(fits):
                    break
                at += int(fits[0])
                i = int(near[at])
                pieces.append((i, int(start[i]), int(left[i])))
                space -= int(left[i])
                unused[i] = False
                at += 1
            cut = near[unused[near]]
            if space and len(cut):
                seed = int(cut[0])
                pieces.append((seed, int(start[seed]), space))
                start[seed] += space
                left[seed] -= space
                space = 0
        if space:
            return full, pieces
        full.append(pieces)
        pieces = []


def powers_of_two(pieces: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    """The pieces cut into sequences whose lengths are falling powers of two."""
    out: list[list[tuple[int, int, int]]] = []
    total, rest = sum(p[2] for p in pieces), list(pieces)
    while total:
        space = 1 << (total.bit_length() - 1)
        total -= space
        own = []
        while space:
            i, start, n = rest.pop(0)
            take = min(n, space)
            own.append((i, start, take))
            space -= take
            if n > take:
                rest.insert(0, (i, start + take, n - take))
        out.append(own)
    return out


def pack_documents(docs: DataFrame, tokenizer_path: str, end_token: int, length: int = 4096,
                   shard_tokens: int = 2_000_000, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece of a document in a sequence.

    Columns: the id, ``start`` (tokens of the document before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit token ids), ``doc_tokens``
    (all tokens of the document, end token included), ``sequence_id``, ``offset``
    in the sequence.
    """
    if length & (length - 1):
        raise ValueError("the sequence length must be a power of two")
    id_type = docs.schema[id_column].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _tokenizers.get(tokenizer_path) or _tokenizers.setdefault(tokenizer_path,
                                                                            WordTokenizer(tokenizer_path))
        sequence = TaskContext.get().partitionId() << _SEQUENCE_BITS
        ids: list = []
        tokens: list[np.ndarray] = []
        held = 0

        def pieces_of(last: bool) -> pa.RecordBatch:
            """Pack what is held; unless it is the last shard, an unfinished sequence is held on."""
            nonlocal sequence, ids, tokens, held
            full, rest = pack_shard(tokens, length)
            rows = []
            for own in full + (powers_of_two(rest) if last else []):
                offset = 0
                for i, start, n in own:
                    first, size = carried.get(i, (0, len(tokens[i])))
                    rows.append((ids[i], first + start, n, tokens[i][start:start + n].tobytes(), size, sequence, offset))
                    offset += n
                sequence += 1
            kept = {} if last else {k: (i, s, n) for k, (i, s, n) in enumerate(rest)}
            held_on = {k: (carried.get(i, (0, 0))[0] + s, carried.get(i, (0, len(tokens[i])))[1])
                       for k, (i, s, _) in kept.items()}
            ids, tokens = [ids[i] for i, _, _ in kept.values()], [tokens[i][s:s + n] for i, s, n in kept.values()]
            carried.clear()
            carried.update(held_on)
            held = sum(map(len, tokens))
            return pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], t) for k, t in enumerate(
                    [id_arrow, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()])],
                names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        # Of a held-on document: the tokens packed before, and all its tokens.
        carried: dict[int, tuple[int, int]] = {}
        id_arrow = None
        for batch in batches:
            id_arrow = batch.schema.field("doc_id").type
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                ids += part.column("doc_id").to_pylist()
                new = [np.append(x, np.uint32(end_token)) for x in encoder.encode(part.column("text").to_pylist())]
                tokens += new
                held += sum(map(len, new))
                if held >= shard_tokens:
                    yield pieces_of(last=False)
        if tokens:
            yield pieces_of(last=True)

    return (docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
            .mapInArrow(pack, f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, "
                              "sequence_id long, offset long")
            .withColumnRenamed("doc_id", id_column))
