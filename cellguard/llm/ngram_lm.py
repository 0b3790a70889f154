"""Score texts with a trigram language model kept in compact, sharded tries.

The corpus is read once, in blocks of documents, which are kept as places in their lists
of distinct words.  A block sends each shard the distinct words, word pairs and triples it
needs, with how often they occur in its training documents.  The shard adds up the counts of
all blocks and builds its part of the
model: for pairs and for triples a trie with a level of contexts and a level of successors.  Both levels and
the pointers between them are monotone sequences in Elias-Fano code, probabilities
are quantised to one byte, and the levels are memory-mapped.  A pair is looked up by
finding its context and then searching among that context's successors.  The answers go
back to the blocks, which add up their documents' scores.  Pairs and triples are made anew
from a block's words each time, which takes far less disk than to keep them.

So no table of the whole vocabulary is ever held in one place, and a word as
frequent as you like costs one entry per block.  Pairs and triples are dealt to shards by all
their words, so the successors of a frequent context spread over all shards.

A pair's probability is its share of the context, smoothed with the word's own
probability: ``(c(h, w) + strength * p(w)) / (c(h) + strength)``.  A triple's is smoothed
with that of its last two words in the same way; the first word of a text has no triple.

Odd input: a null or empty text consists of the end token; null ids and repeated
rows are scored like any other row; with no training document all counts are 0.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellguard.session import materialize

START, END = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
_MIX = np.uint64(0x9E3779B97F4A7C15)
#: Quantised probabilities are powers of this base times the least one.
_STEP = 1.1


def _packed(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, with bytes of the same rank side by side."""
    planes = np.ascontiguousarray(values.view("u1").reshape(len(values), -1).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _unpacked(packed: bytes, kind: str) -> np.ndarray:
    """What :func:`_packed` was given."""
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), "u1")
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _mapped(values: np.ndarray) -> np.ndarray:
    """The same values, memory-mapped from a file that has no name and ends with its use."""
    if not values.nbytes:
        return values
    with tempfile.TemporaryFile() as f:
        f.write(values.tobytes())
        f.flush()
        return np.memmap(f, dtype=values.dtype, mode="r", shape=values.shape)


def _packed_rising(values: np.ndarray) -> bytes:
    """Numbers in rising order, packed as the steps between them."""
    return _packed(np.diff(values, prepend=values.dtype.type(0)))


def _unpacked_rising(packed: bytes) -> np.ndarray:
    """What :func:`_packed_rising` was given."""
    return np.cumsum(_unpacked(packed, "<u8"), dtype=np.uint64)


class EliasFano:
    """A sorted sequence of distinct numbers: low bits as they are, high bits in unary."""

    def __init__(self, values: np.ndarray, universe: int):
        n = max(1, len(values))
        self.n, self.low_bits = len(values), max(0, (universe // n).bit_length() - 1)
        low_type = next(t for t, bits in (("u1", 8), ("<u2", 16), ("<u4", 32), ("<u8", 64)) if self.low_bits <= bits)
        values = values.astype(np.uint64)
        high = (values >> np.uint64(self.low_bits)).astype(np.int64)
        self.low = _mapped((values & np.uint64((1 << self.low_bits) - 1)).astype(low_type))
        bits = np.zeros((universe >> self.low_bits) + len(values) + 65, dtype=bool)
        bits[high + np.arange(len(values))] = True
        bits = np.packbits(np.resize(np.append(bits, np.zeros(-len(bits) % 64, bool)), -(-len(bits) // 64) * 64),
                           bitorder="little").view("<u8")
        self.high = _mapped(bits)
        self.zeros = np.concatenate([[0], np.cumsum(64 - np.bitwise_count(bits).astype(np.int64))])

    def _ones_before(self, bucket: np.ndarray) -> np.ndarray:
        """How many values lie in buckets before each given one: the ones before its opening zero."""
        out = np.zeros(len(bucket), dtype=np.int64)
        later = np.flatnonzero(bucket > 0)
        want = bucket[later] - 1  # the zero that closes the bucket before
        word = np.searchsorted(self.zeros, want, side="right") - 1
        left = want - self.zeros[word]
        bits, at = ~self.high[word], np.zeros(len(want), dtype=np.int64)
        for width in (32, 16, 8, 4, 2, 1):  # halve the stretch that holds the zero
            low = np.bitwise_count(bits & np.uint64((1 << width) - 1)).astype(np.int64)
            right = left >= low
            left = np.where(right, left - low, left)
            at += np.where(right, width, 0)
            bits = np.where(right, bits >> np.uint64(width), bits)
        out[later] = word * 64 + at - want
        return out

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The position of each wanted number, or -1."""
        wanted = wanted.astype(np.uint64)
        bucket = (wanted >> np.uint64(self.low_bits)).astype(np.int64)
        low = (wanted & np.uint64((1 << self.low_bits) - 1)).astype(self.low.dtype)
        at, end = self._ones_before(bucket), self._ones_before(bucket + 1)
        # A frequent context's successors share a few buckets, so these are halved, not walked through.
        top, open_ = end.copy(), np.flatnonzero(at < end)
        while len(open_):
            middle = (at[open_] + top[open_]) >> 1
            below = self.low[middle] < low[open_]
            at[open_[below]] = middle[below] + 1
            top[open_[~below]] = middle[~below]
            open_ = open_[at[open_] < top[open_]]
        out = np.full(len(wanted), -1, dtype=np.int64)
        near = np.flatnonzero(at < end)
        near = near[self.low[at[near]] == low[near]]
        out[near] = at[near]
        return out


class Trie:
    """Contexts, their successors and one byte of probability for each pair of both."""

    def __init__(self, pairs: np.ndarray, counts: np.ndarray, half: int, words: int = 2):
        """``pairs`` are sorted; each is the codes of ``words`` words, the successor last, of ``half`` bits each."""
        self.half = half
        contexts, first = np.unique(pairs >> np.uint64(half), return_index=True)
        self.contexts = EliasFano(contexts, 1 << half * (words - 1))
        # Successors count on from context to context, which makes them one monotone sequence.
        place = np.repeat(np.arange(len(contexts), dtype=np.uint64), np.diff(np.append(first, len(pairs))))
        successors = pairs & np.uint64((1 << half) - 1)
        self.successors = EliasFano((place << np.uint64(half)) | successors, max(1, len(contexts)) << half)
        self.codes = _mapped(quantised(counts))

    def look_up(self, pairs: np.ndarray) -> np.ndarray:
        """The quantised probability of each pair; 0 if the pair is unknown."""
        wanted = pairs >> np.uint64(self.half)
        new = np.diff(wanted, prepend=~wanted[:1]) != 0  # pairs in order share their context with neighbours
        context = self.contexts.find(wanted[new])[np.cumsum(new) - 1]
        out = np.zeros(len(pairs), dtype=np.uint8)
        known = np.flatnonzero(context >= 0)
        relative = (context[known].astype(np.uint64) << np.uint64(self.half)) | (
            pairs[known] & np.uint64((1 << self.half) - 1))
        at = self.successors.find(relative)
        found = at >= 0
        out[known[found]] = self.codes[at[found]]
        return out


def quantised(counts: np.ndarray) -> np.ndarray:
    """One byte for the joint probability of a pair, in units of the least one, that of a single occurrence."""
    return np.minimum(255, 1 + np.rint(np.log(np.maximum(counts, 1)) / np.log(_STEP))).astype(np.uint8) * (counts > 0)


def restored(codes: np.ndarray) -> np.ndarray:
    """What the bytes stand for."""
    return np.where(codes > 0, _STEP ** (codes.astype(np.float64) - 1), 0.0)


def tokens_of(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens each text has, and the codes of all tokens, one end after each text's words."""
    split = [(x or "").encode().lower().split() for x in texts]
    sizes = np.array([len(x) + 1 for x in split], dtype=np.int64)
    codes = np.full(int(sizes.sum()), END, dtype=np.uint64)
    is_word = np.ones(len(codes), dtype=bool)
    is_word[np.cumsum(sizes) - 1] = False
    flat = np.array([w for words in split for w in words], dtype=object)
    if len(flat):
        codes[is_word] = pd.util.hash_array(flat, categorize=False)
    return sizes, codes


class Block:
    """Some documents' distinct words, pairs and triples in order of shard, with the places of their tokens' own."""

    def __init__(self, row: dict, shards: int):
        """``row`` holds Arrow values: the documents, their distinct words and the place of each token's word."""
        self.docs, self.shards = row["docs"].values, shards
        self.sizes = self.docs.field("n_tokens").to_numpy()
        self.starts = np.cumsum(self.sizes) - self.sizes
        words, places = _unpacked_rising(row["words"].as_py()), _unpacked(row["places"].as_py(), "<u4")
        codes = words[places]
        before = np.concatenate([[START], codes[:-1]])
        before[self.starts] = START
        earlier = np.concatenate([[START], before[:-1]])
        earlier[self.starts] = START
        self.levels = [(words, places)] + [np.unique(self._keys_of(*run), return_inverse=True)
                                           for run in ((before, codes), (earlier, before, codes))]

    def _keys_of(self, *words: np.ndarray) -> np.ndarray:
        """The shard of each run of words, then the codes of its words."""
        bits, mixed = code_bits(self.shards, len(words)), words[0]
        for w in words[1:]:
            mixed = (mixed ^ (w * _MIX)) * _MIX
        out = ((mixed >> np.uint64(32)) * np.uint64(self.shards)) >> np.uint64(32)
        for w in words:
            out = (out << np.uint64(bits)) | (((w * _MIX) >> np.uint64(24)) & np.uint64((1 << bits) - 1))
        return out

    def requests(self) -> Iterator[tuple[int, int, bytes, bytes]]:
        """What each shard is asked: the shard, the level, its keys in order, and their counts in this block."""
        trained = np.repeat(self.docs.field("train").to_numpy(zero_copy_only=False).astype(bool), self.sizes)
        for level, (keys, place) in enumerate(self.levels, 1):
            counts = np.bincount(place[trained], minlength=len(keys)).astype("<u4")
            bits = level * code_bits(self.shards, level)
            of = word_shard(keys, self.shards) if level == 1 else (keys >> np.uint64(bits)).astype(np.int64)
            cut = np.flatnonzero(np.diff(of, prepend=-1))
            for a, z in zip(cut, np.append(cut[1:], len(keys))):
                # 56 bits tell all words apart; of the other keys the shard is known.
                own = keys[a:z] >> np.uint64(8) if level == 1 else keys[a:z] & np.uint64((1 << bits) - 1)
                yield int(of[a]), level, _packed_rising(own), _packed(counts[a:z])


def code_bits(shards: int, words: int) -> int:
    """Bits for each word of a pair or triple, so that it fits into 64 with its shard.

    A shard holds some millions of pairs, so with 20 bits each about one in a million shares its code.
    """
    return min(20, (64 - shards.bit_length()) // words)


def word_shard(codes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of a word, which rises with its code."""
    return (((codes >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)).astype(np.int64)


def _answer(shards: int):
    def answer(group: pa.Table) -> pa.Table:
        rows = group.select(["block", "level", "keys", "counts"]).to_pylist()
        out, types, tokens = [], 0, 0
        for level in (1, 2, 3):
            own = [r for r in rows if r["level"] == level]
            keys = [_unpacked_rising(r["keys"]) for r in own]
            if not own:
                continue
            distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
            counts = np.bincount(place, np.concatenate([_unpacked(r["counts"], "<u4") for r in own]), len(distinct))
            if level == 1:
                types, tokens = int((counts > 0).sum()), int(counts.sum())
                values = counts.astype("<u4")
            else:
                trie = Trie(distinct[counts > 0], counts[counts > 0], code_bits(shards, level), level)
                values = trie.look_up(distinct)
            found = np.split(values[place], np.cumsum([len(k) for k in keys])[:-1])
            out += [(r["block"], level, _packed(x)) for r, x in zip(own, found)]
        shard = group.column("shard")[0].as_py()
        return pa.table({"block": pa.array([r[0] for r in out], pa.int64()), "level": pa.array([r[1] for r in out], pa.int32()),
                         "shard": pa.array([shard] * len(out), pa.int32()), "found": pa.array([r[2] for r in out], pa.binary()),
                         "types": pa.array([types] * len(out), pa.int64()), "tokens": pa.array([tokens] * len(out), pa.int64())})
    return answer


def _sums(starts: np.ndarray, values: np.ndarray) -> pa.Array:
    """The sum of each document's values."""
    return pa.array(np.add.reduceat(values, starts))


def score_texts(docs: DataFrame, train: Column, strength: float = 5.0, block_bytes: int = 6_000_000,
                shard_bytes: int = 12_000_000, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with the log10 probability of its text.

    ``train`` tells which documents the model learns from.  Columns: the id,
    ``in_training``, ``n_tokens`` (words and one end), ``n_known`` (those seen in
    training), ``train_tokens`` (of all training documents), ``base_score`` (with
    word probabilities alone) and ``score``.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    own = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"), train.alias("train"))
    size = own.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = int(size // shard_bytes) + 1

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        number = TaskContext.get().partitionId() << 32

        def block() -> pa.RecordBatch:
            nonlocal held, n, number
            table = pa.Table.from_batches(held).combine_chunks()
            held, n, number = [], 0, number + 1
            sizes, codes = tokens_of(table.column("text").to_pylist())
            words, places = np.unique(codes, return_inverse=True)
            docs = pa.StructArray.from_arrays(
                [table.column("doc_id").combine_chunks(), table.column("train").combine_chunks(), pa.array(sizes)],
                names=["doc_id", "train", "n_tokens"])
            return pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.ListArray.from_arrays(pa.array([0, len(docs)], pa.int32()), docs),
                 pa.array([_packed_rising(words)]), pa.array([_packed(places.astype("<u4"))])],
                names=["block", "docs", "words", "places"])

        for batch in batches:
            sizes = np.cumsum([len(x or "") for x in batch.column("text").to_pylist()])
            at = 0
            while at < batch.num_rows:
                done = sizes[at - 1] if at else 0
                to = min(batch.num_rows, int(np.searchsorted(sizes, done + block_bytes - n, side="left")) + 1)
                held.append(batch.slice(at, to - at))
                n += int(sizes[to - 1] - done)
                at = to
                if n >= block_bytes:
                    yield block()
        if held:
            yield block()

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                shard, level, keys, counts = zip(*Block(row, shards).requests())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["block"].as_py()] * len(shard)), pa.array(shard, pa.int32()), pa.array(level, pa.int32()),
                     pa.array(keys), pa.array(counts)], names=["block", "shard", "level", "keys", "counts"])

    # A block is a row of some megabytes, so files are cut by size from the first row on: readers hold a stretch at a time.
    blocks = materialize(own.mapInArrow(
        read, f"block long, docs array<struct<doc_id: {id_type}, train: boolean, n_tokens: long>>, words binary, places binary"),
        "blocks", **{"parquet.block.size": 16 << 20, "parquet.page.size.row.check.min": 1})
    answers = materialize(
        blocks.mapInArrow(ask, "block long, shard int, level int, keys binary, counts binary").groupBy("shard")
        .applyInArrow(_answer(shards), "block long, level int, shard int, found binary, types long, tokens long"), "answers")
    documents = own.filter("train").count()
    totals = answers.groupBy("shard").agg(F.max("types").alias("types"), F.max("tokens").alias("tokens")).agg(
        F.sum("types"), F.sum("tokens")).first()
    types, tokens = totals[0] or 0, totals[1] or 0

    def add_up(asked: pa.Table, answered: pa.Table) -> pa.Table:
        own = Block({name: asked.column(name)[0] for name in asked.column_names}, shards)
        found = sorted(answered.select(["level", "shard", "found"]).to_pylist(), key=lambda x: (x["level"], x["shard"]))
        one, two, three = (np.concatenate([_unpacked(x["found"], kind) for x in found if x["level"] == n])[place]
                           for n, kind, (_, place) in zip((1, 2, 3), ("<u4", "u1", "u1"), own.levels))
        count, pair, triple = one.astype(np.float64), restored(two), restored(three)
        context = np.concatenate([[0], count[:-1]])
        context[own.starts] = documents
        word = (count + 0.1) / (tokens + 0.1 * (types + 1))
        # A quantised count may come out a little above its context's.
        pair = np.minimum(pair, context)
        both = (pair + strength * word) / (context + strength)
        # The two words before a word are the pair of the word before.
        context = np.concatenate([[0], pair[:-1]])
        context[own.starts] = 0
        all_three = (np.minimum(triple, context) + strength * both) / (context + strength)
        total = partial(_sums, own.starts)
        return pa.table(
            [own.docs.field("doc_id"), own.docs.field("train"), own.docs.field("n_tokens"),
             total((count > 0).astype(np.int64)), pa.array(np.full(len(own.sizes), tokens)),
             total(np.log10(word)), total(np.log10(all_three))],
            names=["doc_id", "in_training", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return (blocks.groupBy("block").cogroup(answers.select("block", "level", "shard", "found").groupBy("block"))
            .applyInArrow(add_up, f"doc_id {id_type}, in_training boolean, n_tokens long, n_known long, train_tokens long, "
                                  "base_score double, score double")
            .withColumnRenamed("doc_id", id_column))
