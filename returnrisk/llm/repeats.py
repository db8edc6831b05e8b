"""Removing long byte strings that occur more than once in a corpus, by suffix order."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from returnrisk.llm.frames import ship_with_tasks, store, stored_for_now

ship_with_tasks(__name__)

MIN_BYTES = 200

# Bytes under an anchor hash. Every string of MIN_BYTES holds at least one anchor.
ANCHOR_BYTES = 32

# Text whose suffixes are compared at once in a task, and text whose zones are cut at once.
COMPARE_BYTES = 8 << 20
SLICE_BYTES = 2 << 20

# Zones that a task passes on together.
ZONES_AT_ONCE = 200_000

# Strings that begin within this many bytes of each other are first compared by the bytes they share.
STEP = 42

# Suffixes of more different zones than this at one anchor are not compared in one task.
CROWD = 100_000

# An odd multiplier has an inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class Zones:
    """Cuts the strings of ``length`` bytes in a text into zones by the anchor that each holds.

    The anchor of a string is its part with the smallest hash, the leftmost if
    several are equal. Equal strings therefore have equal anchors at equal
    places, and only strings of zones with equal anchors need comparing.
    """

    def __init__(self, length: int = MIN_BYTES) -> None:
        self.length = length
        self.up, self.down = _powers(_BASE, 1), _powers(_INVERSE, 1)
        self.values = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)

    def of(self, data: bytes) -> tuple[np.ndarray, ...]:
        """Anchor hash, hash of all bytes that the strings cover, first and last start, and place of the anchor."""
        count = len(data) - self.length + 1
        if count <= 0:
            return (np.empty(0, np.int64),) * 5
        if len(self.up) <= len(data):
            self.up, self.down = _powers(_BASE, 2 * len(data)), _powers(_INVERSE, 2 * len(data))
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(self.values[np.frombuffer(data, np.uint8)] * self.up[: len(data)], out=sums[1:])
        grams = (sums[ANCHOR_BYTES:] - sums[:-ANCHOR_BYTES]) * self.down[: len(data) - ANCHOR_BYTES + 1]
        grams ^= grams >> np.uint64(32)
        # Smallest hash in each window, then leftmost: minima from both ends of blocks as wide as a window.
        width = self.length - ANCHOR_BYTES + 1
        ranked = (grams << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64)
        blocks = np.full(-(-len(ranked) // width) * width, np.iinfo(np.uint64).max)
        blocks[: len(ranked)] = ranked
        blocks = blocks.reshape(-1, width)
        ahead = np.minimum.accumulate(blocks, axis=1).ravel()
        behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        chosen = np.minimum(behind[:count], ahead[width - 1 : width - 1 + count]) & np.uint64(0xFFFFFFFF)
        first = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
        last = np.concatenate([first[1:], [count]]) - 1
        place = chosen[first].astype(np.int64)
        covered = (sums[last + self.length] - sums[first]) * self.down[first]
        # Zones are alike only if they lie alike around the anchor.
        covered += (last - first).astype(np.uint64) * np.uint64(_BASE) + (place - first).astype(np.uint64)
        return grams[place].view(np.int64), covered.view(np.int64), first, last, place


def nearest_smaller(positions: np.ndarray, step: int) -> np.ndarray:
    """For each entry the index of the nearest smaller one before (``step`` -1) or after it (1); -1 without one."""
    count = len(positions)
    # The last entry is smaller than all and stands for none.
    values = np.append(positions, -1)
    near = np.append(np.arange(count) + step, count)
    near[(near < 0) | (near > count)] = count
    while (wrong := np.flatnonzero(values[near[:count]] > positions)).size:
        # Everything between a larger entry and its own nearest candidate is larger still.
        near[wrong] = near[near[wrong]]
    return np.where(near[:count] == count, -1, near[:count])


def previous_factors(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The longest previous factor of each suffix, and the earlier suffix that has it (-1 without one).

    ``strings`` holds the suffixes in text order, cut off at one length, as
    rows of bytes. In suffix order the earlier suffix that agrees longest is
    the nearest one before or after with a smaller position.
    """
    count, length = strings.shape
    order = np.argsort(np.ascontiguousarray(strings).view(f"S{length}").ravel(), kind="stable")
    factor, source = np.zeros(count, dtype=np.int64), np.full(count, -1)
    for step in (-1, 1):
        near = nearest_smaller(order, step)
        here = np.flatnonzero(near >= 0)
        suffix, earlier = order[here], order[near[here]]
        differs = strings[suffix] != strings[earlier]
        agree = np.where(differs.any(axis=1), differs.argmax(axis=1), length)
        longer = agree > factor[suffix]
        factor[suffix[longer]], source[suffix[longer]] = agree[longer], earlier[longer]
    return factor, source


def _zones(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The zones of each text, one row each."""
    cut = Zones()
    found: list[tuple[np.ndarray, ...]] = []
    size = 0

    def table() -> pd.DataFrame:
        columns = [np.concatenate(c) for c in zip(*found, strict=True)]
        found.clear()
        return pd.DataFrame(dict(zip(("doc", "anchor", "context", "first", "last", "place"), columns, strict=True)))

    for batch in batches:
        for doc, text in zip(batch["doc"], batch["_text"], strict=True):
            data = (text or "").encode("utf-8", "surrogatepass")
            # In slices, so that a long text takes little memory; a zone on a border becomes two.
            for begin in range(0, len(data) - MIN_BYTES + 1, SLICE_BYTES):
                anchor, context, *places = cut.of(data[begin : begin + SLICE_BYTES + MIN_BYTES - 1])
                found.append((np.full(len(anchor), doc), anchor, context, *(p + begin for p in places)))
                size += len(anchor)
                if size >= ZONES_AT_ONCE:
                    size = 0
                    yield table()
    if found:
        yield table()


def repeated_strings(rows: pd.DataFrame, keep_first: bool) -> tuple[np.ndarray, np.ndarray]:
    """Row and start of each string of MIN_BYTES that occurs more than once in ``rows``.

    ``rows`` are zones with their bytes (``piece``), sorted by document and
    place at each anchor. Equal strings lie alike around equal anchors, so the
    suffixes that begin at one distance before the anchor are compared with
    each other. The first of equal strings is left out with ``keep_first``.
    """
    data = np.frombuffer(b"".join(rows["piece"]), np.uint8)
    first, last, place = (rows[c].to_numpy().astype(np.int64) for c in ("first", "last", "place"))
    # Where each anchor is in the joined bytes.
    anchor = np.cumsum([0, *map(len, rows["piece"])])[:-1] + place - first
    window = np.lib.stride_tricks.sliding_window_view
    shared = MIN_BYTES - STEP + 1
    owners, starts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for nearest in range(0, MIN_BYTES - ANCHOR_BYTES + 1, STEP):
        here = np.flatnonzero((place - first >= nearest) & (place - last < nearest + STEP))
        # Strings can only be equal if the bytes are that all strings of this step share.
        common = window(data, shared)[anchor[here] - nearest] if len(here) else np.empty((0, shared), np.uint8)
        _, kind, count = np.unique(common.view(f"V{shared}").ravel(), return_inverse=True, return_counts=True)
        here = here[count[kind] > 1]
        for before in range(nearest, nearest + STEP):
            begins = here[(first[here] <= place[here] - before) & (place[here] - before <= last[here])]
            if len(begins) < 2:
                continue
            factor, source = previous_factors(window(data, MIN_BYTES)[anchor[begins] - before])
            found = np.flatnonzero(factor == MIN_BYTES)
            if not keep_first:
                found = np.union1d(found, source[found])
            owners.append(begins[found])
            starts.append(place[begins[found]] - before)
    return np.concatenate(owners), np.concatenate(starts)


def _compare(batches: Iterator[pd.DataFrame], keep_first: bool) -> Iterator[pd.DataFrame]:
    """Repeated strings among pieces sorted by anchor and place, as spans of their documents."""
    waiting: list[pd.DataFrame] = []

    def spans(rows: pd.DataFrame) -> pd.DataFrame:
        owner, start = repeated_strings(rows, keep_first)
        order = np.lexsort((start, owner))
        owner, start = owner[order], start[order]
        # Neighbouring strings of a zone make one span.
        new = np.concatenate([[True], (np.diff(start) != 1) | (np.diff(owner) != 0)])[: len(start)]
        begin = np.flatnonzero(new)
        end = np.concatenate([begin[1:], [len(start)]])[: len(begin)] - 1
        return pd.DataFrame({"doc": rows["doc"].to_numpy()[owner[begin]], "from": start[begin], "to": start[end] + MIN_BYTES})

    size = 0
    for batch in batches:
        waiting.append(batch)
        size += int(batch["piece"].map(len).sum())
        if size >= COMPARE_BYTES:
            rows = pd.concat(waiting, ignore_index=True)
            going_on = (rows["anchor"] == rows["anchor"].iloc[-1]).to_numpy()
            waiting = [rows[going_on]]
            size = int(waiting[0]["piece"].map(len).sum())
            if not going_on.all():
                yield spans(rows[~going_on].reset_index(drop=True))
    if waiting and len(rows := pd.concat(waiting, ignore_index=True)):
        yield spans(rows)


def _crowded_spans(pieces: DataFrame, keep_first: bool) -> DataFrame:
    """Repeated strings among pieces of which very many share an anchor.

    Each string is a row of its own here, known by a 128-bit hash, so that the
    counts are summed up before the shuffle and no task gets all of an anchor.
    """
    string = F.substring("piece", F.col("from") - F.col("first") + 1, MIN_BYTES)
    strings = pieces.withColumn("from", F.explode(F.sequence("first", "last"))).select(
        "doc", "from", F.xxhash64(F.lit(1), string).alias("_a"), F.xxhash64(F.lit(2), string).alias("_b")
    )
    first = F.min(F.struct("doc", "from")).alias("_first")
    repeated = strings.groupBy("_a", "_b").agg(F.count("*").alias("_n"), first).where("_n > 1")
    found = strings.join(repeated, ["_a", "_b"])
    if keep_first:
        found = found.where(F.struct("doc", "from") != F.col("_first"))
    return found.select("doc", "from", (F.col("from") + MIN_BYTES).alias("to"))


def _key(docs: DataFrame, doc: str, text: str) -> Column:
    """A number for each document, in the order of its id if that is a whole number."""
    known = F.col(doc).cast("long") if isinstance(docs.schema[doc].dataType, T.IntegralType) else F.lit(None)
    return F.coalesce(known, F.xxhash64(doc, text)).alias("doc")


def repeated_spans(docs: DataFrame, doc: str = "doc_id", text: str = "text", keep_first: bool = False) -> DataFrame:
    """Byte spans (``doc``, ``from``, ``to``) covered by 200-byte strings that occur more than once.

    Spans may overlap. Ids that are whole numbers are given as they are; other
    and null ones by a hash of id and text. A string may repeat
    in another document or in its own; none crosses documents. With
    ``keep_first`` the occurrence in the document with the smallest id, and
    there the first, is left out.
    """
    # All joins below move the texts by this key, and so move them once.
    docs = docs.select(_key(docs, doc, text), F.col(text).alias("_text"))
    cut = docs.mapInPandas(_zones, "doc long, anchor long, context long, first int, last int, place int")
    with stored_for_now(cut, "all-zones") as every:
        # Most anchors occur once, and their zones repeat nothing.
        met = every.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
        # Joined from a stored table, so that Spark can split the zones of a frequent anchor.
        met = store(met, "met-anchors")
        zones = store(every.join(met, "anchor", "left_semi"), "zones")

    # Zones that agree in all their bytes are repeated as a whole, without a look at the text.
    place = F.struct("doc", "first", "last", "place")
    alike = zones.groupBy("anchor", "context").agg(F.count("*").alias("n"), F.min(place).alias("member"))
    alike = store(alike, "kinds")
    if keep_first:
        copied = zones.join(alike.where("n > 1"), ["anchor", "context"]).where(place != F.col("member"))
    else:
        copied = zones.join(alike.where("n > 1"), ["anchor", "context"], "left_semi")
    whole = copied.select("doc", F.col("first").alias("from"), (F.col("last") + MIN_BYTES).alias("to"))

    # One zone of each kind is compared with the other kinds at its anchor.
    several = alike.groupBy("anchor").agg(F.count("*").alias("_kinds")).where("_kinds > 1")
    several = store(several, "shared-anchors")
    compared = alike.join(several, "anchor").select("anchor", (F.col("_kinds") > CROWD).alias("crowded"), "member.*")
    wanted = compared.groupBy("doc").agg(F.collect_list(F.struct("anchor", "crowded", "first", "last", "place")).alias("_zones"))
    pieces = docs.join(wanted, "doc").select("doc", F.col("_text").cast("binary").alias("_data"), F.explode("_zones").alias("_zone"))
    size = F.col("_zone.last") - F.col("_zone.first") + MIN_BYTES
    pieces = pieces.select("doc", "_zone.*", F.substring("_data", F.col("_zone.first") + 1, size).alias("piece"))
    by_anchor = pieces.where("not crowded").repartition("anchor").sortWithinPartitions("anchor", "doc", "first")
    compare = lambda batches: _compare(batches, keep_first)
    return (
        whole.unionByName(by_anchor.mapInPandas(compare, "doc long, from int, to int"))
        .unionByName(_crowded_spans(pieces.where("crowded"), keep_first))
    )


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Maximal runs of sorted spans."""
    runs: list[tuple[int, int]] = []
    for start, end in spans:
        if runs and start <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(end, runs[-1][1]))
        else:
            runs.append((start, end))
    return runs


def remove_repeats(docs: DataFrame, doc: str = "doc_id", text: str = "text", keep_first: bool = False) -> DataFrame:
    """Each document's bytes without repeated strings, as digest: ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256``.

    All occurrences are removed, or with ``keep_first`` all but the first. A null text is empty.
    """
    spans = repeated_spans(docs, doc, text, keep_first).groupBy("doc").agg(
        F.sort_array(F.collect_set(F.struct("from", "to"))).alias("_spans")
    )

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for t, spans in zip(texts, found, strict=True):
            data = (t or "").encode("utf-8", "surrogatepass")
            runs = merged([(s["from"], s["to"]) for s in spans] if spans is not None else [])
            ends = [0, *[x for run in runs for x in run], len(data)]
            kept = b"".join(data[a:b] for a, b in zip(ends[::2], ends[1::2], strict=True))
            rows.append((len(data), len(data) - len(kept), len(runs), hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    docs = docs.select(_key(docs, doc, text), F.col(doc).alias("_id"), F.col(text).alias("_text"))
    return docs.join(spans, "doc", "left").select(F.col("_id").alias(doc), cut(F.col("_text"), F.col("_spans")).alias("_cut")).select(doc, "_cut.*")
