"""Near-duplicate documents by SimHash fingerprints, found with keys from the Golay code."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from returnrisk.llm.components import connected_components
from returnrisk.llm.frames import ROW_KEY, broadcast_if_small, ship_with_tasks, store, with_row_key

ship_with_tasks(__name__)

SHINGLE_WORDS = 4
SEED = 42

# Fingerprints that differ in at most this many bits are linked. The keys below find no pairs beyond it.
MAX_BITS = 4

# The binary Golay code: words of 23 bits, 12 of them data, every 23-bit word within
# 3 bits of exactly one codeword. Generator polynomial, highest power first.
GOLAY_BITS, GOLAY_CHECKS, GOLAY_POLYNOMIAL = 23, 11, 0b101011100011

# Keys that more fingerprints share are divided further.
MAX_SHARING = 4096


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash: each bit is the majority of that bit over the hashes of all word shingles.

    Words are split at ASCII white space and A-Z lower-cased. A text of fewer
    words than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(width, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in spans], dtype=np.uint64)
    ones = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def _remainder(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words by the Golay polynomial; 0 for codewords."""
    words = words.astype(np.int64)
    for bit in range(GOLAY_BITS - 1, GOLAY_CHECKS - 1, -1):
        words ^= (words >> bit & 1) * (GOLAY_POLYNOMIAL << bit - GOLAY_CHECKS)
    return words


def _nearby_errors() -> np.ndarray:
    """For each remainder the error patterns of up to 4 bits that leave it: one, or six; -1 where there are fewer."""
    found: list[list[int]] = [[] for _ in range(1 << GOLAY_CHECKS)]
    for size in range(5):
        patterns = np.array([sum(1 << i for i in bits) for bits in combinations(range(GOLAY_BITS), size)])
        for pattern, remainder in zip(patterns.tolist(), _remainder(patterns).tolist(), strict=True):
            found[remainder].append(pattern)
    width = max(map(len, found))
    return np.array([patterns + [-1] * (width - len(patterns)) for patterns in found])


def nearby_codewords(words: np.ndarray, errors: np.ndarray) -> np.ndarray:
    """Indices (12 bits) of the codewords within 4 bits of each 23-bit word; -1 where there are fewer.

    Words that differ in up to 2 bits have one in common: the codeword nearest
    to a word halfway between them lies within 3 bits of that and so within 4
    bits of both.
    """
    near = errors[_remainder(words)]
    return np.where(near < 0, -1, (words[:, None] ^ near) >> GOLAY_CHECKS)


def link_keys(fingerprints: np.ndarray, errors: np.ndarray) -> list[np.ndarray]:
    """Keys for each fingerprint such that any two within 4 bits share one.

    The 64 bits are cut into segments a and b of 23 bits and c of 18. Either a
    and b both hold at most 2 of the differing bits, and nearby codewords of
    both agree; or one of them holds 3 or more, and of the other and c at most
    one bit differs, so the other is equal, or c is and nearby codewords of the
    other agree.
    """
    bits = fingerprints.astype(np.uint64)
    a, b, c = (bits >> 41).astype(np.int64), (bits >> 18 & (1 << 23) - 1).astype(np.int64), (bits & (1 << 18) - 1).astype(np.int64)
    near_a, near_b = nearby_codewords(a, errors), nearby_codewords(b, errors)
    both = np.where((near_a[:, :, None] < 0) | (near_b[:, None, :] < 0), -1, near_a[:, :, None] << 12 | near_b[:, None, :])
    with_c = [np.where(near < 0, -1, near << 18 | c[:, None]) for near in (near_a, near_b)]
    kinds = [both.reshape(len(bits), -1), a[:, None], b[:, None], *with_c]
    keys = np.concatenate([np.where(k < 0, -1, k | kind << 56) for kind, k in enumerate(kinds)], axis=1)
    return [row[row >= 0] for row in keys]


def _forest(pairs: np.ndarray) -> list[tuple[int, int]]:
    """The pairs that join what no earlier pair has joined."""
    above: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := above.get(x, x)) != x:
            above[x] = x = above.get(up, up)
        return x

    kept = []
    for a, b in pairs.tolist():
        if (x := root(a)) != (y := root(b)):
            above[x] = y
            kept.append((a, b))
    return kept


def _links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Verified links among rows sorted by key: enough to connect what is linked, not every pair."""
    rest = (np.empty(0, np.int64), np.empty(0, np.int64))
    for batch in _with_end(batches):
        keys, prints = rest
        if batch is not None:
            keys = np.concatenate([keys, batch["key"].to_numpy()])
            prints = np.concatenate([prints, batch["fingerprint"].to_numpy()])
            # The last key may go on in the next batch.
            cut = np.searchsorted(keys, keys[-1]) if len(keys) else 0
            rest = (keys[cut:], prints[cut:])
            keys, prints = keys[:cut], prints[:cut]
        found, left = [], np.arange(len(keys))
        step = 1
        while len(left := left[left + step < len(keys)]) and len(left := left[keys[left] == keys[left + step]]):
            near = left[np.bitwise_count((prints[left] ^ prints[left + step]).view(np.uint64)) <= MAX_BITS]
            found.append(np.stack([prints[near], prints[near + step]], axis=1))
            step += 1
        edges = _forest(np.unique(np.concatenate(found), axis=0)) if found else []
        yield pd.DataFrame(edges, columns=["a", "b"], dtype=np.int64)


def _with_end(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    yield from batches
    yield None


def fingerprint_links(fingerprints: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) between distinct ``fingerprint`` values that differ in at most 4 bits.

    They connect the same fingerprints as all such pairs would.
    """
    errors = _nearby_errors()

    @F.pandas_udf("array<long>")
    def keys_of(values: pd.Series) -> pd.Series:
        return pd.Series(link_keys(values.to_numpy(), errors), dtype=object)

    keyed = store(fingerprints.select("fingerprint", F.explode(keys_of("fingerprint")).alias("key")), "keys")
    # A key that many share is divided by all pairs of six equal parts of the
    # fingerprint: 4 differing bits leave at least two parts equal.
    common = store(keyed.groupBy("key").count().where(F.col("count") > MAX_SHARING).select("key"), "common")
    common = broadcast_if_small(common)
    part = lambda i: F.shiftright("fingerprint", i * 11).bitwiseAND(F.lit((1 << 11) - 1))
    finer = [F.xxhash64("key", F.lit(i), F.lit(j), part(i), part(j)) for i, j in combinations(range(6), 2)]
    divided = keyed.join(common, "key", "left_semi").select("fingerprint", F.explode(F.array(*finer)).alias("key"))
    groups = keyed.join(common, "key", "left_anti").select("fingerprint", "key").unionByName(divided)
    return groups.repartition("key").sortWithinPartitions("key").mapInPandas(_links, "a long, b long")


def fingerprint_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``fingerprint``, the SimHash of each whole text as a signed long."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t) for t in texts], dtype=np.uint64).view(np.int64))

    return docs.withColumn("fingerprint", simhash(F.col(text)))


def near_duplicate_groups(printed: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Add ``component_id``: the smallest id among all documents reachable over links of at most 4 bits.

    ``printed`` is a stored table with the ids and their ``fingerprint``. Equal
    fingerprints are reduced to one before any comparison. Null ids are never
    the smallest. Ids may be null or repeated, so groups are told apart by
    ``_root``, one of their fingerprints.
    """
    owners = store(printed.groupBy("fingerprint").agg(F.min(doc_id).alias("_least")), "fingerprints")
    roots = connected_components(fingerprint_links(owners.select("fingerprint")))
    rooted = owners.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "_least", F.coalesce("root", "fingerprint").alias("_root")
    )
    smallest = rooted.groupBy("_root").agg(F.min("_least").alias("component_id"))
    return printed.join(rooted.join(smallest, "_root").select("fingerprint", "_root", "component_id"), "fingerprint")


def drop_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group; the columns stay as they are.

    Of rows that agree in id and text one stays.
    """
    keyed = docs.transform(with_row_key, [doc_id, text])
    printed = store(fingerprint_documents(keyed, text).select(doc_id, *ROW_KEY, "fingerprint"), "fingerprints")
    first = F.min(F.struct(F.col(doc_id).isNull(), doc_id, *ROW_KEY)).alias("_first")
    kept = near_duplicate_groups(printed, doc_id).groupBy("_root").agg(first)
    kept = kept.select(*[F.col(f"_first.{k}").alias(k) for k in ROW_KEY])
    copy = F.row_number().over(Window.partitionBy(*ROW_KEY).orderBy(*ROW_KEY))
    return keyed.join(kept, ROW_KEY).withColumn("_copy", copy).where("_copy = 1").select(*docs.columns)
