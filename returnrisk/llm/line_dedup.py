"""Removing lines and runs of sentences that an earlier document has already."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from returnrisk.llm.frames import ship_with_tasks, store
from returnrisk.llm.repeats import merged

ship_with_tasks(__name__)

# Shorter lines recur by chance or as headings and stay, unless the lines around them recur too.
MIN_WORDS = 15

# The end of a sentence with the white space after it.
_SENTENCE_END = re.compile(r"""[.!?]["'”’»)\]]*\s+""")


def _digest(words: str) -> bytes:
    return xxhash.xxh3_128_digest(words.encode("utf-8", "surrogatepass"))


def long_lines(text: str | None, min_words: int = MIN_WORDS) -> list[tuple[bytes, int, int]]:
    """Lines of at least ``min_words`` words: digest of the normalised line, start and end in code points."""
    found, start = [], 0
    for line in (text or "").split("\n"):
        words = line.lower().split()
        if len(words) >= min_words:
            found.append((_digest(" ".join(words)), start, start + len(line)))
        start += len(line) + 1
    return found


def passages(text: str | None, min_words: int = MIN_WORDS) -> set[tuple[bytes, int, int]]:
    """What is compared, like ``long_lines``: the long lines, and runs of whole sentences or short lines.

    The runs are the shortest ones of at least ``min_words`` words that begin
    or end with each sentence, also across line ends. Together they cover every
    longer run. Their digest is made of those of their sentences.
    """
    text = text or ""
    found = set(long_lines(text, min_words))
    # Of each sentence: its start, and the words and digests before it.
    starts, before, digests = [], [0], bytearray()
    first, start = 0, 0
    for line in text.split("\n"):
        stop = start + len(line)
        for end in [*[m.end() for m in _SENTENCE_END.finditer(text, start, stop)], stop]:
            if words := text[start:end].lower().split():
                starts.append(start)
                before.append(before[-1] + len(words))
                digests += _digest(" ".join(words))
                # Runs that end here: those that no earlier end completed, and always the shortest.
                low = first
                while before[-1] - before[first] >= min_words:
                    first += 1
                for i in range(max(0, min(low, first - 1)), first):
                    run = bytes(digests[16 * i :])
                    found.add((run if len(run) == 16 else xxhash.xxh3_128_digest(run), starts[i], end))
            start = end
        start = stop + 1
    return found


def repeated_line_spans(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", min_words: int = MIN_WORDS) -> DataFrame:
    """The passages to remove: ``doc_id``, ``start`` and ``end`` (code points in the original text, exclusive).

    Passages are long lines and runs of sentences or short lines; they are equal if they agree
    but for case and white space. Of equal ones that in the document with the
    smallest id stays, and there the first. Overlapping ones are given as one.
    Repeated rows with one id and text count as one document. Null ids rank
    first.
    """

    def passages_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, *x) for i, t in enumerate(batch.column("_body").to_pylist()) for x in passages(t, min_words)]
            at, digest, start, end = zip(*rows, strict=True) if rows else ((),) * 4
            owners = [batch.column(c).take(pa.array(at, pa.int64())) for c in ("_id", "_text")]
            places = [pa.array(digest, pa.binary()), pa.array(start, pa.int32()), pa.array(end, pa.int32())]
            yield pa.RecordBatch.from_arrays([*owners, *places], ["_id", "_text", "digest", "start", "end"])

    @F.pandas_udf("array<struct<start:int,end:int>>")
    def joined(spans: pd.Series) -> pd.Series:
        return pd.Series([[{"start": a, "end": b} for a, b in merged([(s["start"], s["end"]) for s in row])] for row in spans], dtype=object)

    # Different texts may share an id.
    owned = docs.select(F.col(doc_id).alias("_id"), F.xxhash64(F.col(text)).alias("_text"), F.col(text).alias("_body"))
    places = T.StructType().add("digest", T.BinaryType()).add("start", T.IntegerType()).add("end", T.IntegerType())
    found = owned.mapInArrow(passages_of, T.StructType(owned.schema.fields[:2] + places.fields))
    found = store(found, "passages")
    # Most passages occur once. Only a short key of each is counted, and the rest goes on with those
    # that occur again. Both sides are large, so the join is a merge at every size.
    key = F.xxhash64("digest")
    met = store(found.groupBy(key.alias("_key")).agg(F.count("*").alias("n")).where("n > 1").select("_key"), "met-passages")
    again = found.withColumn("_key", key).join(met.hint("merge"), "_key", "left_semi").drop("_key")
    again = store(again, "repeated-passages")
    place = F.struct("_id", "_text", "start")
    first = again.groupBy("digest").agg(F.min(place).alias("_first"), F.max(place).alias("_last"))
    first = store(first.where(~F.col("_first").eqNullSafe(F.col("_last"))).select("digest", "_first"), "first-passages")
    later = again.join(first, "digest").where(~place.eqNullSafe(F.col("_first")))
    spans = later.groupBy("_id", "_text").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("_spans"))
    return spans.select(F.col("_id").alias(doc_id), F.explode(joined("_spans")).alias("_span")).select(doc_id, "_span.*")
