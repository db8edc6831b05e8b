"""Packing tokenized documents into sequences of one length."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from returnrisk.llm.frames import ship_with_tasks

ship_with_tasks(__name__)

SEQUENCE_LENGTH = 1024
# The id after each document.
END_ID = 0
# Documents packed together. More of them fill sequences better and take more memory.
GROUP_DOCUMENTS = 4096
# A shorter gap is padded rather than filled with a piece cut off another document.
MIN_CUT = 8
# Ids held before they are passed on.
_BATCH_IDS = 1 << 20

# How the byte-level vocabulary splits texts before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Encoder:
    """Turns texts into the ids of a byte-level vocabulary.

    The vocabulary comes as two files with equal ids: ``ranks`` is the faster
    one to use, ``vocabulary`` also takes texts with endless white space.
    """

    def __init__(self, ranks: bytes, vocabulary: str) -> None:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self._fast = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})
        self._vocabulary, self._steady = vocabulary, None

    def __call__(self, text: str) -> np.ndarray:
        try:
            return self._fast.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            if self._steady is None:
                self._steady = Tokenizer.from_str(self._vocabulary)
                self._steady.encode_special_tokens = True
            return np.array(self._steady.encode(text, add_special_tokens=False).ids, dtype=np.uint32)


class Bins:
    """The room left in a row of bins, in a tournament tree that finds the first bin with enough of it."""

    def __init__(self, count: int, capacity: int) -> None:
        self.leaves = 1 << max(0, count - 1).bit_length()
        # Each node holds the most room of any bin below it; the root is node 1.
        self.most = [capacity] * (2 * self.leaves)

    def place(self, size: int) -> int:
        """Put a piece into the first bin that has room for it."""
        most, node = self.most, 1
        while node < self.leaves:
            node *= 2
            node += most[node] < size
        most[node] -= size
        found = node - self.leaves
        while node > 1:
            node //= 2
            most[node] = max(most[2 * node], most[2 * node + 1])
        return found


# A piece: which document of the group, its first id and its number of ids.
Piece = tuple[int, int, int]


def first_fit_decreasing(pieces: list[Piece], capacity: int) -> list[list[Piece]]:
    """Pieces by bin: the longest first, each into the first bin with room."""
    bins, packed = Bins(len(pieces), capacity), []
    for piece in sorted(pieces, key=lambda p: -p[2]):
        at = bins.place(piece[2])
        if at == len(packed):
            packed.append([])
        packed[at].append(piece)
    return packed


def fill_gaps(packed: list[list[Piece]], capacity: int, min_cut: int = MIN_CUT) -> list[list[Piece]]:
    """Break up the emptiest bins and fill the gaps of the fuller ones with their pieces, cut to size.

    Without this, documents of one length just over half a sequence would leave
    nearly half of each sequence empty.
    """
    size = lambda b: sum(p[2] for p in b)
    packed = sorted(packed, key=size, reverse=True)
    at = 0
    while at < len(packed) - 1:
        gap, donor = capacity - size(packed[at]), packed[-1]
        if gap < min_cut:
            at += 1
            continue
        doc, start, length = donor.pop()
        taken = min(gap, length)
        packed[at].append((doc, start, taken))
        if taken < length:
            donor.append((doc, start + taken, length - taken))
        elif not donor:
            packed.pop()
    return packed


def pack_documents(
    docs: DataFrame, tokenizer_dir: str, text: str = "text", doc_id: str = "doc_id",
    length: int = SEQUENCE_LENGTH, group_documents: int = GROUP_DOCUMENTS,
) -> DataFrame:
    """Cut and pack all documents into sequences of at most ``length`` tokens.

    Each document is its ids and a closing id 0, so a null or empty text is
    that id alone. Whole sequences are cut off it first; what is left is packed
    first-fit decreasing with that of the other documents of its group. Groups
    are random, of about ``group_documents``; only the last sequence of a group
    can have a large gap.

    Returns one row per piece: ``doc_id``, its ``start`` in the document and
    ``length``, its ``ids`` (little-endian unsigned 32-bit numbers),
    ``doc_tokens`` of the whole document, and its place: ``sequence_id`` and
    ``offset``. Repeated rows and ids are packed like other documents.
    ``tokenizer_dir`` holds the vocabulary, ``byte_bpe_50k.tiktoken`` and
    ``byte_bpe_50k.json``.
    """
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = f.read()
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.json"), encoding="utf-8") as f:
        vocabulary = f.read()

    groups = max(1, -(-docs.count() // group_documents))
    dealt = F.xxhash64(F.lit(11), F.col(doc_id), F.col(text))
    docs = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text"), dealt.alias("_order"))
    docs = docs.withColumn("_group", F.pmod("_order", F.lit(groups)))
    # In a fixed order, so that a repeated task packs the same sequences.
    docs = docs.repartition("_group").sortWithinPartitions("_group", "_order")
    result = T.StructType([T.StructField("_id", docs.schema["_id"].dataType)])
    for name in ("start", "length", "doc_tokens", "sequence_id", "offset"):
        result = result.add(name, T.LongType())
    result = result.add("ids", T.BinaryType())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Encoder(ranks, vocabulary)
        group, sequence = None, 0
        rest: list[tuple] = []
        rows: list[tuple] = []
        kind = None

        def pack_rest() -> None:
            nonlocal sequence
            pieces = [(i, 0, len(ids)) for i, (_, _, ids, _) in enumerate(rest)]
            for packed in fill_gaps(first_fit_decreasing(pieces, length), length):
                offset = 0
                for i, begin, size in packed:
                    owner, start, ids, total = rest[i]
                    rows.append((owner, start + begin, size, total, (group << 32) + sequence, offset, ids[begin : begin + size].tobytes()))
                    offset += size
                sequence += 1
            rest.clear()

        def passed_on() -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True))
            rows.clear()
            types = [kind, *[pa.int64()] * 5, pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], result.names)

        held = 0
        for batch in batches:
            kind = batch.column("_id").type
            # One document at a time, so that a batch of long texts is not held twice.
            for owner, body, its_group in zip(*(batch.column(c) for c in ("_id", "_text", "_group")), strict=True):
                if (its_group := its_group.as_py()) != group or len(rest) >= 4 * group_documents:
                    pack_rest()
                    if its_group != group:
                        group, sequence = its_group, 0
                owner = owner.as_py()
                ids = np.append(encode(body.as_py() or ""), np.uint32(END_ID)).astype("<u4")
                whole = len(ids) - len(ids) % length
                for start in range(0, whole, length):
                    rows.append((owner, start, length, len(ids), (group << 32) + sequence, 0, ids[start : start + length].tobytes()))
                    sequence += 1
                if whole < len(ids):
                    rest.append((owner, whole, ids[whole:].copy(), len(ids)))
                held += len(ids)
                if held >= _BATCH_IDS and rows:
                    held = 0
                    yield passed_on()
        pack_rest()
        if rows:
            yield passed_on()

    packed = docs.mapInArrow(pack, result)
    return packed.withColumnRenamed("_id", doc_id).select(doc_id, "start", "length", "ids", "doc_tokens", "sequence_id", "offset")
