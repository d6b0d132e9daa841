"""Token ids in binary files from which single documents can be read.

A file holds one Zstandard frame for each document, its ids as little-endian 32-bit numbers. Two
skippable frames follow: the documents' keys as an Arrow stream, and a seek table in the published seekable format
with each frame's sizes and the low half of its XXH64. Any Zstandard program unpacks such
a file to the ids of all its documents in a row.
"""

from __future__ import annotations

import json
import re
import struct
import uuid
from collections.abc import Callable, Collection, Iterator
from functools import lru_cache
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.segments import ManyStrings, Remembered, stretches
from logloom.llm.words import WHITE_SPACE, slices, text_bytes, word_table
from logloom.session import checkpointed

#: Skippable frames of the seekable format: the seek table's frame and its last bytes, and a frame for users.
TABLE_FRAME, TABLE_END, KEYS_FRAME = 0x184D2A5E, 0x8F92EAB1, 0x184D2A50
FOOTER, HEADER = struct.Struct("<IBI"), struct.Struct("<II")
CHECKSUMS = 0x80
LEVEL = 3
#: Tokens that a reader returns at once, in bytes; a longer document comes alone.
BATCH_BYTES = 4_000_000
#: Distinct stretches of text that a Python worker remembers, and bytes of text whose stretches it looks up at once.
REMEMBERED, LOOKUP_BYTES = 1_000_000, 4_000_000
WORDS = word_table(WHITE_SPACE)
#: Common settings under which letters, each digit and other signs are encoded apart from each other.
APART = {
    "normalizer": {"type": "Sequence", "normalizers": [
        {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
    "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]},
}


def _cuts(apart: bool) -> np.ndarray:
    """Between which two neighbouring bytes a text may be cut without a change to its ids: after white space, and with
    the settings ``APART`` where ASCII letters, digits and other signs meet. Letters stay with an apostrophe before
    them, as in ``'s``, and characters beyond ASCII with both neighbours, since they may combine."""
    cuts = np.zeros((256, 256), bool)
    if apart:
        kinds = np.array([1 if chr(i).isalpha() else 2 if chr(i).isdigit() else 0 for i in range(128)])
        cuts[:128, :128] = (kinds[:, None] != kinds) | (kinds == 2)
        cuts[ord("'"), :128] &= kinds != 1
    cuts[~WORDS] = True
    return cuts


class WordTokenizer:
    """A tokenizer that drops white space, so that each distinct word, or part of one, needs to be encoded only once."""

    def __init__(self, settings: str):
        tokenizer = tokenizers.Tokenizer.from_str(settings)
        if tokenizer.encode(" \n\t", add_special_tokens=False).ids:
            raise ValueError("needs a tokenizer that drops white space")
        self.encode_all = ManyStrings(tokenizer, plain=False)
        self.known = Remembered(self._ids, pa.large_list(pa.uint32()), REMEMBERED)
        found = json.loads(settings)
        raw = not any(token.normalized for token in tokenizer.get_added_tokens_decoder().values())
        self.cuts = _cuts(raw and all(found[name] == value for name, value in APART.items()))

    def _ids(self, strings: pa.Array) -> pa.Array:
        ids, bounds = self.encode_all(strings.to_pylist())
        return pa.LargeListArray.from_arrays(bounds, ids.astype(np.uint32))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the n + 1 bounds between the texts."""
        data, at = text_bytes(texts)
        inside, first = WORDS[data], np.ones(len(data), bool)
        first[1:] = self.cuts[data[:-1], data[1:]]
        for mark in self.encode_all.special:
            for found in re.finditer(re.escape(mark.encode()), data):
                first[found.start() + 1:found.end()] = False
        first[at[at < len(data)]] = True
        first &= inside
        ids = self.known(stretches(data[inside], np.flatnonzero(first[inside])))
        return ids.flatten().to_numpy(), np.asarray(ids.offsets)[np.searchsorted(np.flatnonzero(first), at)] - ids.offsets[0].as_py()


@lru_cache(1)
def word_tokenizer(settings: str) -> WordTokenizer:
    return WordTokenizer(settings)


def word_encoder(tokenizer_file: str) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Encode texts with a file of the tokenizers library. The file is read here, so executors need no copy."""
    with open(tokenizer_file, encoding="utf-8") as file:
        settings = file.read()
    return lambda texts: word_tokenizer(settings).encode(texts)


class TokenWriter:
    """Writes one file, frame by frame."""

    def __init__(self, stream: Any):
        self.stream, self.frames, self.packer = stream, [], zstandard.ZstdCompressor(level=LEVEL)

    def add(self, tokens: bytes) -> None:
        frame = self.packer.compress(tokens)
        self.frames.append((len(frame), len(tokens), xxhash.xxh64_intdigest(tokens) & 0xFFFFFFFF))
        self.stream.write(frame)

    def close(self, keys: pa.Table) -> None:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, keys.schema) as out:
            out.write_table(keys)
        packed = sink.getvalue()
        table = np.array(self.frames, "<u4").tobytes() + FOOTER.pack(len(self.frames), CHECKSUMS, TABLE_END)
        self.stream.write(HEADER.pack(KEYS_FRAME, packed.size))
        self.stream.write(packed)
        self.stream.write(HEADER.pack(TABLE_FRAME, len(table)) + table)
        self.stream.close()


class TokenReader:
    """Reads the keys and seek table of one file, and then only the frames asked for."""

    def __init__(self, file: Any):
        self.file, size = file, file.size()
        count, _, end = FOOTER.unpack(self._at(size - FOOTER.size, FOOTER.size))
        if end != TABLE_END:
            raise ValueError("no seek table at the end of the file")
        self.frames = np.frombuffer(self._at(size - FOOTER.size - 12 * count, 12 * count), "<u4").reshape(count, 3)
        self.starts = np.r_[0, np.cumsum(self.frames[:, 0], dtype=np.int64)]
        _, length = HEADER.unpack(self._at(int(self.starts[-1]), HEADER.size))
        self.keys = pa.ipc.open_stream(self._at(int(self.starts[-1]) + HEADER.size, length)).read_all().column(0).combine_chunks()
        #: How many tokens of the file come before each document.
        self.before = np.cumsum(self.frames[:, 1], dtype=np.int64) // 4 - self.frames[:, 1] // 4

    def _at(self, start: int, size: int) -> bytes:
        self.file.seek(start)
        return self.file.read(size)

    def tokens(self, i: int) -> bytes:
        """The ids of document ``i`` as little-endian 32-bit numbers."""
        packed, size, checksum = self.frames[i].tolist()
        tokens = zstandard.ZstdDecompressor().decompress(self._at(int(self.starts[i]), packed), max_output_size=size)
        if xxhash.xxh64_intdigest(tokens) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {i} does not match its checksum")
        return tokens


def write_token_files(docs: DataFrame, folder: str, encode: Callable, end: int | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode all texts and write them in ascending order of ``key`` to files in ``folder``.

    ``folder`` must be in a store that all executors reach. ``end`` is an id to put after each document. Returns a
    table of the finished files: ``number`` (their order), ``path``, ``n_docs`` and ``n_tokens``. A task that runs
    again writes a new file, and only files in the table count. Null and empty texts have no ids of
    their own; null keys come first, and rows that share a key are all kept, ordered by text. A long
    text is one frame. No rows give no files.
    """
    tail = np.array([] if end is None else [end], np.uint32).astype("<u4").tobytes()
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, keys, number = None, [], TaskContext.get().partitionId()
        for batch in batches:
            if writer is None and len(batch):
                store, base = fs.FileSystem.from_uri(folder)
                store.create_dir(base)
                name = f"part-{number:06d}-{uuid.uuid4().hex[:12]}.zst"
                writer = TokenWriter(store.open_output_stream(f"{base}/{name}", compression=None))
            for texts in slices(batch.column(1), LOOKUP_BYTES):
                ids, at = encode(texts)
                data, at = memoryview(ids.astype("<u4").tobytes()), (at * 4).tolist()
                for a, b in zip(at, at[1:]):
                    writer.add(bytes(data[a:b]) + tail)
            keys.append(batch.select([0]))
            pa.default_memory_pool().release_unused()
        if writer:
            writer.close(pa.Table.from_batches(keys))
            yield pa.RecordBatch.from_pydict({
                "number": pa.array([number]), "path": pa.array([f"{folder.rstrip('/')}/{name}"]), "n_docs": pa.array([len(writer.frames)]),
                "n_tokens": pa.array([sum(size for _, size, _ in writer.frames) // 4])})

    ordered = rows.repartitionByRange("key").sortWithinPartitions("key", "text")
    return checkpointed(ordered.mapInArrow(run, "number long, path string, n_docs long, n_tokens long"))


def read_token_files(files: DataFrame, keys: Collection | None = None, key_type: str = "long") -> DataFrame:
    """The documents of the files that :func:`write_token_files` returned, or only those with one of ``keys``.

    Returns ``key``, ``start`` (tokens of all documents before it), ``n_tokens`` and ``tokens`` (little-endian 32-bit
    ids). Only the frames of returned documents are read. A frame that does not match its checksum is an error.
    """
    wanted = None if keys is None else pa.array(keys)
    before = F.sum("n_tokens").over(Window.orderBy("number")) - F.col("n_tokens")  # one row for each file

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            store, path = fs.FileSystem.from_uri(row["path"])
            with store.open_input_file(path) as file:
                reader = TokenReader(file)
                chosen = np.ones(len(reader.keys), bool) if wanted is None else pc.is_in(reader.keys, wanted.cast(reader.keys.type)).to_numpy(False)
                found = np.flatnonzero(chosen)
                sizes = np.cumsum(reader.frames[found, 1], dtype=np.int64)
                for part in np.split(found, np.flatnonzero(np.diff(sizes // BATCH_BYTES)) + 1):
                    yield pa.RecordBatch.from_pydict({
                        "key": reader.keys.take(pa.array(part)), "start": pa.array(reader.before[part] + row["before"]),
                        "n_tokens": pa.array(reader.frames[part, 1].astype(np.int64) // 4),
                        "tokens": pa.array([reader.tokens(i) for i in part.tolist()], pa.binary())})

    rows = files.select("path", before.alias("before")).repartition(max(files.count(), 1))
    return rows.mapInArrow(run, f"key {key_type}, start long, n_tokens long, tokens binary")
