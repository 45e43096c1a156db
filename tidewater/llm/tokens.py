"""Token files: encode documents with a public tokenizer and store the ids.

The table is range-partitioned by document id; every task encodes its range in
order and writes it as wavelet-matrix files (see ``wavelet``) below a shared
folder.  Encoding is the expensive part, so a task remembers the ids of words
it has met: tokenizers that drop white space encode each word on its own.
"""

from __future__ import annotations

import functools
import json
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import reliable_checkpoint
from tidewater.sources.files import _filesystem

from . import wavelet
from .tables import in_batches, texts_of
from .words import slices

END_ID = 1
SHARD_TOKENS = 8_000_000
_REMEMBERED = 600_000  # words whose ids a worker keeps; it starts again beyond that


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordEncoder:
    """``Tokenizer.encode(text, add_special_tokens=False).ids`` for many texts at once."""

    def __init__(self, definition: str):
        import regex
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        spec = json.loads(definition)
        steps = (spec.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
        split = steps[0]
        self.by_word = (split.get("type") == "Split" and split.get("behavior") == "Removed" and bool(split.get("invert"))
                        and [n["type"] for n in (spec.get("normalizer") or {}).get("normalizers", [])]
                        == ["NFC", "Replace", "Lowercase"] and [s["type"] for s in steps] == ["Split", "ByteLevel"])
        if self.by_word:
            self.split = regex.compile(split["pattern"]["Regex"])
            # Latin-1 needs no normalising beyond lower case; other words go through the tokenizer itself
            self.plain = regex.compile("[!-~¡-ÿ]+")
            by_byte = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
            self.byte_names = {c: by_byte.pre_tokenize_str(chr(c))[0][0] for c in range(0x21, 0x100)
                               if not 0x7F <= c <= 0xA0}

    def _piece(self, piece: str) -> bytes:
        ids = self.pieces[piece] = _packed([t.id for t in self.model.tokenize(piece.translate(self.byte_names))])
        return ids

    def _word(self, word: str) -> bytes:
        if self.plain.fullmatch(word) and "<|" not in word:
            pieces = self.pieces
            ids = b"".join([pieces.get(p) or self._piece(p) for p in self.split.findall(word.lower())])
        else:
            ids = _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        self.known[word] = ids
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and how many each text has."""
        texts = pc.fill_null(texts, "")
        if not self.by_word:
            ids = [e.ids for e in self.tokenizer.encode_batch(texts.to_pylist(), add_special_tokens=False)]
            return np.array([i for one in ids for i in one], np.uint32), np.array([len(one) for one in ids], np.int64)
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        if len(self.pieces) > _REMEMBERED:
            self.pieces.clear()
        lists = pc.ascii_split_whitespace(texts)
        words = lists.flatten().dictionary_encode()
        known, new = self.known, self._word
        ids = [known.get(w) or new(w) for w in words.dictionary.to_pylist()]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat, starts = np.frombuffer(b"".join(ids), "<u4"), np.cumsum(sizes) - sizes
        index = words.indices.to_numpy(zero_copy_only=False)
        counts = sizes[index]
        ends = np.cumsum(counts)
        total = int(ends[-1]) if len(ends) else 0
        out = flat[np.repeat(starts[index] - (ends - counts), counts) + np.arange(total)] if total else np.zeros(0, "<u4")
        bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))])
        return out, np.diff(np.concatenate([[0], ends])[bounds])


@functools.lru_cache(maxsize=1)
def encoder_for(definition: str) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs, so that it keeps the words it met."""
    return WordEncoder(definition)


def read_vocabulary(path: str) -> str:
    """The tokenizer file's text, read once on the driver and sent to the tasks (a few MB)."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def write_token_files(docs: DataFrame, vocabulary: str, folder: str, end_id: int = END_ID,
                      shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Encode every text and write token files in ascending ``doc_id`` order.

    ``end_id`` closes each document.  NULL and empty texts hold only that id;
    a NULL ``doc_id`` sorts first; rows that share an id follow each other.
    A file closes once it holds ``shard_tokens`` ids and never cuts a document.
    Returns one row per file: part, shard, path, docs, tokens, start (ids in
    all files before it).  The files are complete when this returns; a task
    that runs again replaces its files by equal ones.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary)
    run_folder = f"{folder.rstrip('/')}/{uuid.uuid4().hex}"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = encoder_for(shared.value)
        part, shard = TaskContext.get().partitionId(), 0
        filesystem, root = _filesystem(run_folder)
        filesystem.create_dir(root, recursive=True)
        ids: list[int | None] = []
        tokens: list[np.ndarray] = []
        sizes: list[np.ndarray] = []
        held = 0

        def close() -> pa.RecordBatch:
            ends = np.cumsum(np.concatenate(sizes))
            name = f"tokens-{part:06d}-{shard:05d}.twm"
            unfinished = f"{root.rstrip('/')}/.{name}.{uuid.uuid4().hex}.tmp"
            with filesystem.open_output_stream(unfinished) as file:
                file.write(wavelet.encode(np.concatenate(tokens), ids, ends))
            filesystem.move(unfinished, f"{root.rstrip('/')}/{name}")
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "shard": pa.array([shard], pa.int32()), "path": [f"{run_folder}/{name}"],
                "docs": pa.array([len(ids)], pa.int64()), "tokens": pa.array([int(ends[-1])], pa.int64())})

        for batch in slices(batches):
            found, counts = encoder.encode(batch.column("text"))
            closed = np.cumsum(counts)
            ids += batch.column("doc_id").to_pylist()
            tokens.append(np.insert(found, closed, end_id))
            sizes.append(counts + 1)
            held += len(tokens[-1])
            if held >= shard_tokens:
                yield close()
                ids, tokens, sizes, held, shard = [], [], [], 0, shard + 1
        if ids:
            yield close()

    ordered = texts_of(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = reliable_checkpoint(in_batches(ordered, write, "part int, shard int, path string, docs long, tokens long"))
    # one row per file of millions of ids, so a single task can add them up
    before = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("part", "shard", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))
    return files.join(starts, ["part", "shard"])


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per stored document, from the files that ``write_token_files`` listed.

    Columns: doc_id, start (ids of all documents before it), n_tokens and
    ids_crc32 (CRC-32 of the ids as little-endian unsigned 32-bit integers).
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                filesystem, name = _filesystem(path)
                with filesystem.open_input_stream(name) as file:
                    stored = wavelet.WaveletFile(file.read())
                ids, ends = stored.tokens().astype("<u4"), stored.ends
                starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(stored.doc_ids, pa.int64()), "start": pa.array(starts + start),
                    "n_tokens": pa.array(ends - starts),
                    "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)], pa.int64())})

    # a task per file or so: their rows are few, but each stands for megabytes
    spread = files.select("path", "start").repartition(max(1, files.count()))
    return in_batches(spread, read, "doc_id long, start long, n_tokens long, ids_crc32 long")
