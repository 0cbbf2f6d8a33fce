"""Byte-level BPE encoding through a table of distinct words, and decoding.

Encoding a word costs far more than looking it up, and a corpus repeats most
of its words. So texts are split into words, each distinct word is encoded
once, and its ids are joined back to every place where it stands. Common words,
up to a fixed number, travel to all tasks; the others are joined by a shuffle.
Which words count as common is judged by some of the texts. That decides only
how a word gets its ids, not which.

Texts meet their other words in compressed blocks, which are shuffled once and
written nowhere else. They hold one number for each word of a text: common words
have small ones, so that blocks take less room than the texts' ids.

A word here is what the tokenizer encodes on its own: letters, digits or signs
with at most one space before them. Texts are first cut at white space, which
is cheap, and each task takes each cut piece apart only once.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airshed.sources.tables import read_table

# Most entries of the table of common words that every task holds (about 60
# MB of memory), whatever the corpus.
COMMON_WORDS = 300_000
# About as many texts tell which words are common.
JUDGED_TEXTS = 30_000
# Most words that a task counts before it passes them on.
COUNTED_WORDS = 300_000
# Most chunks that a task remembers at a time.
HELD_CHUNKS = 100_000
# Most texts that a task has as Python strings at a time, and their most bytes unless one text alone has more.
HELD_TEXTS = 500
HELD_BYTES = 4_000_000

# Stands among the numbers of a text's words for a word that is not common.
_GAP = b"\xff" * 4

# Unicode white space.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# The pattern by which byte-level tokenizers part a text into words.
_WORDS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+"
    rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+").findall


class Splitter:
    """Cuts texts into chunks and chunks into words; both join to the text.

    A chunk is a special token, or a run of other characters than white space
    with the white space before it. No word crosses a chunk's boundary.
    """

    def __init__(self, special: list[str]):
        self.special = frozenset(special)
        parts = [re.escape(s) for s in sorted(special, key=len, reverse=True)]
        self.cut = re.compile(f"({'|'.join(parts)})") if parts else None
        self.runs = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+").findall

    def chunks(self, text: str) -> list[str]:
        if self.cut is None or not self.cut.search(text):
            return self.runs(text)
        found = []
        for i, part in enumerate(self.cut.split(text)):
            found += [part] if i % 2 else self.runs(part)
        return found

    def words(self, chunk: str) -> list[str]:
        return [chunk] if chunk in self.special else _WORDS(chunk)


class Lookup(dict):
    """Chunks with the numbers of their common words, and their other words.

    A chunk of common words alone maps to its numbers, four bytes each. Another
    one maps to a tuple: the numbers with a gap for each other word, and those words.
    """

    def __init__(self, split: Splitter, common: dict[str, bytes]):
        super().__init__()
        self.split, self.common = split, common

    def __missing__(self, chunk: str) -> bytes | tuple[bytes, list[str]]:
        words = self.split.words(chunk)
        numbers = b"".join([self.common.get(w, _GAP) for w in words])
        others = [w for w in words if w not in self.common]
        if len(self) >= HELD_CHUNKS:
            self.clear()
        self[chunk] = found = (numbers, others) if others else numbers
        return found

    def text(self, text: str) -> tuple[bytes, list[str]]:
        """The numbers of a text's words, with gaps, and the words that belong there."""
        parts, others = [self[c] for c in self.split.chunks(text)], []
        for i, part in enumerate(parts):
            if type(part) is tuple:
                parts[i] = part[0]
                others += part[1]
        return b"".join(parts), others


def id_type(tokenizer: str) -> np.dtype:
    """The narrowest type for a tokenizer's ids."""
    largest = max(Tokenizer.from_str(tokenizer).get_vocab().values(), default=0)
    return np.dtype(np.uint16 if largest <= 0xFFFF else np.uint32)


def special_tokens(tokenizer: str) -> list[str]:
    """Added tokens of a tokenizer given as JSON; texts may contain them."""
    return [t.content for t in Tokenizer.from_str(tokenizer).get_added_tokens_decoder().values()]


def _release() -> None:
    """Hand freed memory back to the system: Python workers live on after a task and would keep it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _tidy(run):
    """``run``, a function for mapInArrow, in a worker that keeps no freed memory before or after it."""
    def tidied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _release()
        yield from run(batches)
        _release()
    return tidied


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Batches in small parts with their texts, so that a task holds few texts at a time."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            most = HELD_BYTES + (ends[start - 1] if start else 0)
            fit = max(1, int(np.searchsorted(ends, most, "right")) - start)
            part = batch.slice(start, min(fit, HELD_TEXTS))
            yield part, [t or "" for t in part.column("text").to_pylist()]
            start += part.num_rows


def _count(split: Splitter):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks: Counter[str] = Counter()
        words: dict[str, int] = {}
        for _, texts in _texts(batches):
            for text in texts:
                chunks.update(split.chunks(text))
                if len(chunks) > HELD_CHUNKS:
                    _add_words(chunks, words)
                    if len(words) > COUNTED_WORDS:
                        yield _table(words)
                        words.clear()
        _add_words(chunks, words)
        yield _table(words)

    def _add_words(chunks: Counter[str], words: dict[str, int]) -> None:
        for chunk, n in chunks.items():
            for word in split.words(chunk):
                words[word] = words.get(word, 0) + n
        chunks.clear()

    def _table(words: dict[str, int]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())],
            names=["word", "count"])
    return run


@cache
def _model(tokenizer: str) -> Tokenizer:
    """One tokenizer for all tasks of a Python worker: each further one would keep 40 MB for good."""
    model = Tokenizer.from_str(tokenizer)
    model.no_truncation()
    model.no_padding()
    return model


def _encode(tokenizer: str, kind: np.dtype):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(tokenizer)
        for batch in batches:
            words = batch.column("word").dictionary_encode()
            found = model.encode_batch_fast(words.dictionary.to_pylist(), add_special_tokens=False)
            ids = pa.array([np.array(e.ids, kind).tobytes() for e in found], pa.binary())
            yield batch.append_column("ids", ids.take(words.indices))
    return run


def common_words(texts: DataFrame, tokenizer: str) -> tuple[list[str], pa.Array]:
    """The most frequent words of some of the texts, most frequent first, and the bytes of their ids."""
    split = Splitter(special_tokens(tokenizer))
    some = texts.select("text").sample(min(1.0, JUDGED_TEXTS / max(1, texts.count())), seed=1)
    words = some.mapInArrow(_tidy(_count(split)), "word string, count bigint").groupBy("word").agg(F.sum("count").alias("count"))
    top = words.orderBy(F.desc("count"), "word").limit(COMMON_WORDS)
    table = (top.mapInArrow(_tidy(_encode(tokenizer, id_type(tokenizer))), "word string, count bigint, ids binary")
             .toArrow().sort_by([("count", "descending"), ("word", "ascending")]))
    return table["word"].to_pylist(), table["ids"].combine_chunks()


class Parts:
    """The ids of numbered words, one after the other, with each word's start and size."""

    def __init__(self, ids: pa.Array, kind: np.dtype):
        self.flat = np.frombuffer(b"".join(ids.to_pylist()), kind)
        self.sizes = pc.binary_length(ids).to_numpy(zero_copy_only=False).astype(np.int64) // kind.itemsize
        self.starts = np.cumsum(self.sizes) - self.sizes


def _packed(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpacked(data: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(data).read_next_batch()


def _look_up(split: Splitter, common):
    """Texts as packed blocks: the numbers of their words, and the words that have none in ``common``.

    Those get the numbers after the common ones, by their place in the block's list.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Lookup(split, common.value)
        for batch, texts in _texts(batches):
            found, places = [known.text(t) for t in texts], {}
            others = [len(known.common) + places.setdefault(w, len(places)) for _, words in found for w in words]
            numbers = np.frombuffer(b"".join([n for n, _ in found]), np.uint32).copy()
            numbers[numbers == 0xFFFFFFFF] = others
            sizes = pa.array([len(n) // 4 for n, _ in found], pa.int32())
            block = [_packed(batch.drop_columns(["text"]).append_column("size", sizes)),
                     # First bytes, second bytes and so on stand together, which compresses far better.
                     _packed(pa.RecordBatch.from_arrays(list(numbers.view(np.uint8).reshape(-1, 4).T.copy()), names=[*"0123"])),
                     _packed(pa.RecordBatch.from_arrays([pa.array(places, pa.string())], names=["word"]))]
            name = int.from_bytes(hashlib.blake2b(b"".join(block), digest_size=8).digest(), signed=True)
            yield pa.RecordBatch.from_arrays([pa.array([name], pa.int64()), *(pa.array([b]) for b in block)],
                                             names=["block", "texts", "numbers", "words"])
    return run


def _other_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, packed in zip(batch.column("block"), batch.column("words")):
            words = _unpacked(packed.as_py()).column("word")
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(name, len(words)), pa.array(np.arange(len(words), dtype=np.int32)), words],
                names=["block", "place", "word"])


def _filled(numbers: np.ndarray, ends: np.ndarray, common: Parts, words: pa.StructArray | None,
            kind: np.dtype) -> pa.ListArray:
    """The ids of a block's texts, whose words are given by their numbers."""
    flat, sizes, starts = common.flat, common.sizes, common.starts
    if words is not None:
        place, ids = words.flatten()
        others = Parts(ids, kind)
        # Equal blocks share their words, so that a place may come more than once.
        size, start = np.zeros((2, len(place)), np.int64)
        size[place], start[place] = others.sizes, len(flat) + others.starts
        flat = np.concatenate([flat, others.flat])
        sizes, starts = np.concatenate([sizes, size]), np.concatenate([starts, start])
    long = sizes[numbers]
    done = np.concatenate([[0], np.cumsum(long)])
    flat = flat[np.repeat(starts[numbers] - done[:-1], long) + np.arange(done[-1])]
    return pa.ListArray.from_arrays(pa.array(done[ends], pa.int32()), pa.array(flat.astype(np.int32)))


def _fill(common, kind: np.dtype):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed, numbers, words in zip(*map(batch.column, ("texts", "numbers", "found"))):
                texts = _unpacked(packed.as_py())
                split = np.stack([c.to_numpy() for c in _unpacked(numbers.as_py()).columns], axis=1)
                ends = np.cumsum([0, *texts.column("size").to_pylist()])
                yield (texts.drop_columns(["size"]).append_column(
                    "token_ids", _filled(split.view(np.uint32).ravel(), ends, common.value, words.values, kind)))
    return run


def encode(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` (array of int) in place of the text column.

    ``tokenizer`` is a byte-level BPE tokenizer in the JSON of the tokenizers
    library. The ids are those of its encode() without added special tokens,
    truncation or padding; special tokens that a text contains get their own
    ids. A NULL or empty text has no ids. All rows come back, in any order. A
    given column named ``token_ids`` is replaced.
    """
    rest = [c for c in docs.columns if c not in (text_col, "token_ids")]
    texts = docs.select(F.col(text_col).cast("string").alias("text"),
                        F.struct(*rest).alias("rest") if rest else F.lit(None).cast("int").alias("rest"))
    split, kind = Splitter(special_tokens(tokenizer)), id_type(tokenizer)
    share = docs.sparkSession.sparkContext.broadcast
    words, ids = common_words(texts, tokenizer)
    numbers, parts = share({w: i.to_bytes(4, "little") for i, w in enumerate(words)}), share(Parts(ids, kind))
    # Both uses below read all columns, so that Spark shuffles the blocks once for both.
    blocks = (texts.mapInArrow(_tidy(_look_up(split, numbers)), "block bigint, texts binary, numbers binary, words binary")
              .repartition("block"))
    # Sorted, so that a word comes to be encoded once and not at each of its places.
    words = (blocks.mapInArrow(_tidy(_other_words), "block bigint, place int, word string")
             .repartition("word").sortWithinPartitions("word")
             .mapInArrow(_tidy(_encode(tokenizer, kind)), "block bigint, place int, word string, ids binary"))
    found = words.groupBy("block").agg(F.collect_list(F.struct("place", "ids")).alias("found"))
    done = (blocks.join(found, "block", "left")
            .mapInArrow(_tidy(_fill(parts, kind)), f"rest {texts.schema['rest'].dataType.simpleString()}, token_ids array<int>"))
    return done.select(*[F.col("rest")[c].alias(c) for c in rest], "token_ids")


def pieces(tokenizer: str) -> list[bytes]:
    """The bytes that each id stands for.

    Byte-level vocabularies write each byte as one visible character: the
    printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    model = Tokenizer.from_str(tokenizer)
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    added = {i: t.content for i, t in model.get_added_tokens_decoder().items()}
    return [added[i].encode() if i in added else bytes(byte[c] for c in model.id_to_token(i) or "")
            for i in range(model.get_vocab_size())]


def _decode(table):
    """Texts of ids, passed on in small parts, so that a task holds few of them at a time."""
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        piece = table.value.__getitem__
        _release()
        for column in columns:
            for start in range(0, len(column), HELD_TEXTS):
                ids = column.slice(start, HELD_TEXTS)
                ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()])
                flat = ids.flatten().to_numpy()
                yield pa.array([b"".join(map(piece, flat[a:b].tolist())).decode("utf-8", "replace")
                                for a, b in zip(ends, ends[1:])], pa.string())
            column = ids = flat = None
            _release()
    return run


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` with ``decoded``, the text of its ``token_ids``.

    The ids meet their pieces in a join with the vocabulary, whose fixed size
    lets each task hold it. Bytes that are not UTF-8 become U+FFFD.
    """
    table = encoded.sparkSession.sparkContext.broadcast(pieces(tokenizer))
    return encoded.withColumn("decoded", F.arrow_udf(_decode(table), "string")("token_ids"))


def round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Digests of each document's ids and of the text that they decode to."""
    done = decode(encode(docs.select("doc_id", "text"), tokenizer), tokenizer)
    return done.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer's JSON; by default the 50k one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def documents_round_trip(spark, root: str) -> DataFrame:
    """Encode every document and decode it again."""
    return round_trip(read_table(spark, root, "documents"), read_tokenizer())
