"""Pack tokenised documents into sequences of one length: concatenate and cut.

All documents, in input order, form one long stream of token ids that is cut
every ``length`` ids.  Only the last sequence is short, so there is no other
padding.  A document's place in the stream is a prefix sum, taken in two
passes: each input part numbers its own ids and reports its total, and the
totals, one number per part, are summed up to where each part begins.

Tokenising runs in Python on executors, on Arrow batches.  The ids are written
to the shared checkpoint folder, so texts are tokenised once, and a lost
executor cannot change the order that the sums rest on.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from packetlens.llm.batches import small_batches
from packetlens.session import cut_lineage
from packetlens.sources.tables import read_table

SEQUENCE_LENGTH = 1024
TOKENIZER_FILE = "byte_bpe_50k.json"
DOCUMENT_END = 0

# Encoded words kept by a Python worker, at about 200 bytes each.
CACHED_WORDS = 1_000_000
SLICE_BYTES = 8 << 20
SENTENCE_MARKS = ".,;:!?"


class WordEncoder(dict):
    """Token ids of texts, put together from the ids of their words.

    For byte-level vocabularies that split texts into words with the space
    before them, numbers and other marks: no token then reaches from one such
    part into the next, so a word is encoded once and remembered.  Texts with
    longer runs of white space are encoded whole.
    """

    def __init__(self, tokenizer_json: str, width: int):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model, self.typecode = self.tokenizer.model, {2: "H", 4: "I"}[width]
        self.marks: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return array(self.typecode, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _word_ids(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():  # a single part: "\u0120" is how the vocabulary writes a space
            return array(self.typecode, [t.id for t in self.model.tokenize("\u0120" + word)]).tobytes()
        stem = word.rstrip(SENTENCE_MARKS)
        if len(stem) < len(word) and stem[-1:].isalnum():
            marks = word[len(stem):]
            if marks not in self.marks:
                self.marks[marks] = self._ids(marks)
            return self[stem] + self.marks[marks]
        return self._ids(" " + word)

    def __missing__(self, word: str) -> bytes | None:
        if not word or word[0].isspace() or word[-1].isspace():
            return None
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self[word] = self._word_ids(word)
        return ids

    def encode(self, text: str) -> bytes:
        first, *words = text.split(" ")
        if not first[-1:].isspace():
            try:
                return (self._ids(first) if first else b"") + b"".join(map(self.__getitem__, words))
            except TypeError:  # a word that cannot be encoded alone
                pass
        return self._ids(text)


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str, width: int) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(tokenizer_json, width)


def _pieces_of(batch: pa.RecordBatch, bytes_column: str) -> Iterator[pa.RecordBatch]:
    """Slices of a batch that hold few bytes, or a single row."""
    sizes = pc.fill_null(pc.binary_length(batch[bytes_column]), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes) // SLICE_BYTES
    edges = np.flatnonzero(np.diff(group, prepend=-1)) if len(sizes) else []
    for at, end in zip(edges, [*edges[1:], len(sizes)]):
        yield batch.slice(at, end - at)


def tokenize(documents: DataFrame, tokenizer_json: str, end_id: int = DOCUMENT_END) -> DataFrame:
    """Token ids of each document, with their place within the input part.

    Columns: ``doc_id, part, part_start, tokens`` and ``ids``, unsigned
    integers of 2 bytes, or of 4 for vocabularies over 65,536.
    """
    from tokenizers import Tokenizer

    width = 2 if max(Tokenizer.from_str(tokenizer_json).get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    end = end_id.to_bytes(width, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, at = _encoder(tokenizer_json, width), TaskContext.get().partitionId(), 0
        for batch in (piece for b in batches for piece in _pieces_of(b, "text")):
            ids = [encoder.encode(t.as_py() or "") + end for t in batch["text"]]
            tokens = np.asarray([len(x) for x in ids], np.int64) // width
            ends = at + np.cumsum(tokens)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.full(len(ids), part, np.int32)), pa.array(ends - tokens), pa.array(tokens), pa.array(ids, pa.binary())],
                names=["doc_id", "part", "part_start", "tokens", "ids"],
            )
            at = int(ends[-1]) if len(ends) else at
        encoder.clear()  # the worker lives on, perhaps for another job

    doc_id = documents.select("doc_id").schema[0].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {doc_id}, part int, part_start bigint, tokens bigint, ids binary")


def pack(documents: DataFrame, tokenizer_json: str, length: int = SEQUENCE_LENGTH, end_id: int = DOCUMENT_END) -> DataFrame:
    """Pieces of documents, laid out in sequences of ``length`` token ids.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored.  Each
    document is followed by ``end_id``, so null and empty texts take one id.
    Repeated rows are packed each.  An empty table gives no pieces.

    Columns: ``doc_id``; ``start``, ids of the document before the piece;
    ``length``; ``ids``, as unsigned little-endian 32-bit integers;
    ``doc_tokens``; ``sequence_id`` and ``offset``, the piece's place; and
    ``cut``, whether the document goes on in the next sequence.
    """
    with small_batches(documents.sparkSession):
        tokens = cut_lineage(tokenize(documents, tokenizer_json, end_id))
    totals = tokens.groupBy("part").agg(F.sum("tokens").alias("total"))
    before = W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    starts = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("first"))
    # One row per input part: a few megabytes even for a million parts.
    placed = tokens.join(F.broadcast(starts), "part").select("doc_id", (F.col("first") + F.col("part_start")).alias("at"), "tokens", "ids")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (piece for b in batches for piece in _pieces_of(b, "ids")):
            at, tokens = (batch[c].to_numpy(zero_copy_only=False) for c in ("at", "tokens"))
            count = (at + tokens - 1) // length - at // length + 1
            row = np.repeat(np.arange(len(at)), count)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            sequence = at[row] // length + nth
            begin = np.maximum(sequence * length, at[row])
            end = np.minimum((sequence + 1) * length, at[row] + tokens[row])
            ids, last = [], -1
            for r, b, e in zip(row, begin - at[row], end - at[row]):
                if r != last:
                    raw = batch["ids"][int(r)].as_py()
                    whole, last = np.frombuffer(raw, f"<u{len(raw) // tokens[r]}"), r
                ids.append(whole[b:e].astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(row)), pa.array(begin - at[row]), pa.array(end - begin), pa.array(ids, pa.binary()), pa.array(tokens[row]),
                 pa.array(sequence), pa.array(begin - sequence * length), pa.array(end < at[row] + tokens[row])],
                names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "cut"],
            )

    doc_id = documents.select("doc_id").schema[0].dataType.simpleString()
    return placed.mapInArrow(cut, f"doc_id {doc_id}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint, cut boolean")


def read_tokenizer(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """A tokenizer file's content; ``folder`` defaults to ``$TOKENIZER_DIR``.

    The driver reads it and sends it along, so executors need no such file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf8") as f:
        return f.read()


def piece_digests(pieces: DataFrame) -> DataFrame:
    """``pieces`` with a CRC-32 in place of the ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "cut")


def pack_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in sequences of 1,024 ids: where each piece lies, and its checksum."""
    return piece_digests(pack(read_table(spark, base_dir, "documents"), read_tokenizer()))
