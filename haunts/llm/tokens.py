"""Token ids of whole texts, stored in as few bits as the vocabulary needs.

Documents are tokenized in order and written as blocks. A block holds whole
documents: their ids packed at a fixed width, and where each document ends. A
document is thus found by its block's offsets, and any run of ids is unpacked
at once without reading the ids before it. Blocks are the rows of a Parquet
table, so they are written and committed by Spark to any shared storage.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from haunts.session import fresh_dir

END_ID = 1
#: Ids after which a block is closed at the end of the document.
BLOCK_IDS = 65_536
#: Words whose ids a worker remembers; beyond that it starts anew.
KNOWN_WORDS = 1_000_000
TOKENIZER_FILE = "word_bpe_49k.json"

_PUNCTUATED = re.compile(rb"(.*[0-9A-Za-z])([!-/:-@\[-`{-~]+)", re.DOTALL)
#: A control character that text hardly has and that is a token of its own.
_MARK = "\x01"
_BLOCKS = ("shard int, block int, first long, n_ids long, width int, doc_ids array<long>, ends array<long>, "
           "bits binary")


def pack(ids: np.ndarray, width: int) -> bytes:
    """``ids`` at ``width`` bits each, most significant bit first."""
    if width % 8 == 0:  # whole bytes, which need no single bits
        return ids.astype(">u4").view(np.uint8).reshape(-1, 4)[:, 4 - width // 8:].tobytes()
    bits = np.unpackbits(ids.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)
    return np.packbits(bits[:, 32 - width:].reshape(-1)).tobytes()


def unpack(bits: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a packed block."""
    if width % 8 == 0:
        size = width // 8
        whole = np.zeros((stop - start, 4), np.uint8)
        whole[:, 4 - size:] = np.frombuffer(bits, np.uint8, (stop - start) * size, start * size).reshape(-1, size)
        return whole.view(">u4").reshape(-1).astype(np.uint32)
    first, last = start * width // 8, -(-stop * width // 8)
    skip = start * width - first * 8
    run = np.unpackbits(np.frombuffer(bits, np.uint8, last - first, first))[skip:skip + (stop - start) * width]
    full = np.zeros((stop - start, 32), np.uint8)
    full[:, 32 - width:] = run.reshape(-1, width)
    return np.packbits(full, axis=1).view(">u4").reshape(-1).astype(np.uint32)


class _Encoder:
    """Ids of a text as little-endian unsigned 32-bit integers."""

    def __init__(self, definition: str, by_word: bool) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.by_word = by_word
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        mark = self.tokenizer.encode(_MARK, add_special_tokens=False).ids
        self.mark = mark[0] if len(mark) == 1 else None
        self.known: dict[bytes, bytes] = {}

    def _parts(self, word: bytes) -> tuple[bytes, ...]:
        """The word and the punctuation after it, so that a word is encoded once whatever follows it."""
        found = _PUNCTUATED.fullmatch(word)
        return found.groups() if found and not any(s in word for s in self.special) else (word,)

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word_ids(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word, cut from those of one text that has a mark between the words."""
        if self.mark is None or not words:
            return self._ids([w.decode() for w in words])
        found = self._ids([f" {_MARK} ".join(w.decode() for w in words)])[0]
        cuts = np.flatnonzero(np.frombuffer(found, "<u4") == self.mark).tolist()
        if len(cuts) != len(words) - 1:  # a word has the mark itself
            return self._ids([w.decode() for w in words])
        return [found[4 * a:4 * b] for a, b in zip([0, *[c + 1 for c in cuts]], [*cuts, len(found) // 4], strict=True)]

    def encode(self, text: str) -> bytes:
        if not self.by_word:
            return self._ids([text])[0]
        words = text.encode("utf-8", "replace").split()
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        new = {w: self._parts(w) for w in set(words).difference(self.known)}
        parts = list({p for found in new.values() for p in found}.difference(self.known))
        self.known.update(zip(parts, self._word_ids(parts), strict=True))
        self.known.update((w, b"".join(map(self.known.__getitem__, found))) for w, found in new.items())
        return b"".join(map(self.known.__getitem__, words))


def words_stand_alone(definition: str) -> bool:
    """Whether a tokenizer's definition shows that white space only separates words, so that each can be encoded alone.

    That is so if its first step keeps nothing but what a pattern matches, and
    the pattern can't match white space. Other tokenizers get whole texts.
    """
    step = json.loads(definition).get("pre_tokenizer") or {}
    while step.get("type") == "Sequence" and step["pretokenizers"]:
        step = step["pretokenizers"][0]
    if step.get("type") != "Split" or step["behavior"] != "Removed" or not step["invert"]:
        return step.get("type") in ("WhitespaceSplit", "Whitespace")
    pattern = re.sub(r"\[\^[^\[\]]*\\s[^\[\]]*\]", "", step["pattern"].get("Regex", " "))  # classes of all but white space
    return not re.search(r"[\s.]|\[\^|\\[^p]|\\p\{\^?[ZC]", pattern)


@lru_cache(maxsize=2)
def _encoder(definition: str, by_word: bool) -> _Encoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return _Encoder(definition, by_word)


def write_tokens(docs: DataFrame, tokenizer_file: str, path: str, order_by: Sequence[str | Column] = ("doc_id",),
                 end_id: int = END_ID) -> None:
    """Tokenize ``text`` of every row and write the blocks to ``path``, in the order of ``order_by``.

    Null texts are empty and have only the end id; rows with a null doc_id
    come first, repeated rows stay repeated. Where white space only separates
    words, each distinct word is encoded once. The file is read here and sent to
    the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    by_word = words_stand_alone(definition)
    width = max(max(Tokenizer.from_str(definition).get_vocab_size(with_added_tokens=True) - 1, end_id).bit_length(), 1)
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    end = np.array([end_id], "<u4").tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value, by_word)
        shard, block, first = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int | None] = []
        ends: list[int] = []
        ids: list[bytes] = []

        def close() -> pa.RecordBatch:
            packed = pack(np.frombuffer(b"".join(ids), "<u4"), width)
            return pa.RecordBatch.from_arrays([
                pa.array([shard], pa.int32()), pa.array([block], pa.int32()), pa.array([first], pa.int64()),
                pa.array([ends[-1]], pa.int64()), pa.array([width], pa.int32()), pa.array([doc_ids], pa.list_(pa.int64())),
                pa.array([ends], pa.list_(pa.int64())), pa.array([packed], pa.binary())],
                ["shard", "block", "first", "n_ids", "width", "doc_ids", "ends", "bits"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                own = encoder.encode(text.as_py() or "") + end
                ids.append(own)
                doc_ids.append(doc_id.as_py())
                ends.append((ends[-1] if ends else 0) + len(own) // 4)
                if ends[-1] >= BLOCK_IDS:
                    yield close()
                    block, first = block + 1, first + ends[-1]
                    doc_ids, ends, ids = [], [], []
        if ends:
            yield close()

    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) if isinstance(c, str) else c for c in order_by]
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                 *[k.alias(f"_key{i}") for i, k in enumerate(keys)])
     .repartitionByRange(n, *[f"_key{i}" for i in range(len(keys))])
     .sortWithinPartitions(*[f"_key{i}" for i in range(len(keys))], "text")
     .select("doc_id", "text").mapInArrow(blocks, _BLOCKS).write.parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read the files back: doc_id, start (ids of all documents before it), n_tokens and ids.

    ``ids`` are little-endian unsigned 32-bit integers, the end id included.
    """
    stored = spark.read.schema(_BLOCKS).parquet(path)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                b = {c: batch.column(c)[row].as_py() for c in batch.schema.names}
                ids = unpack(b["bits"], b["width"], 0, b["n_ids"]).astype("<u4").tobytes()
                starts = [0, *b["ends"][:-1]]
                yield pa.RecordBatch.from_arrays([
                    pa.array([b["shard"]] * len(starts), pa.int32()), pa.array(b["doc_ids"], pa.int64()),
                    pa.array([b["first"] + s for s in starts], pa.int64()),
                    pa.array([e - s for s, e in zip(starts, b["ends"], strict=True)], pa.int64()),
                    pa.array([ids[4 * s:4 * e] for s, e in zip(starts, b["ends"], strict=True)], pa.binary())],
                    ["shard", "doc_id", "at", "n_tokens", "ids"])

    # One row per shard, so as many as there were writing tasks.
    before = stored.groupBy("shard").agg(F.sum("n_ids").alias("size")).select("shard", F.coalesce(
        F.sum("size").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    return (stored.mapInArrow(documents, "shard int, doc_id long, at long, n_tokens long, ids binary")
            .join(F.broadcast(before), "shard")
            .select("doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids"))


def default_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def token_files(docs: DataFrame, tokenizer_file: str, order_by: Sequence[str | Column] = ("doc_id",)) -> DataFrame:
    """Write the ids of all documents, read them back and list them.

    Returns doc_id, start, n_tokens and ids_crc32 (of the document's ids as
    little-endian unsigned 32-bit integers).
    """
    path = fresh_dir(docs.sparkSession, "tokens")
    write_tokens(docs, tokenizer_file, path, order_by)
    return read_tokens(docs.sparkSession, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_files_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token files of the whole ``documents`` table in ascending doc_id order."""
    return token_files(spark.read.parquet(f"{source_dir}/documents.parquet"), default_tokenizer())
