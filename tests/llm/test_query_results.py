"""What the corpus queries return for a folder of tables, against plain Python over the same rows."""

import hashlib
import math
import os
import re
import unicodedata
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from returnrisk.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def texts(spark, folder):
    """Text by document; ids are unique in these tables."""
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def _found(df, columns):
    """The named columns of each document's row, once for every document."""
    rows = df.select("doc_id", *columns).collect()
    found = {r["doc_id"]: tuple(r)[1:] for r in rows}
    assert len(rows) == len(found)
    return found


def _sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _quality(text):
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_quality_statistics(spark, folder, texts):
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    found = _found(queries.document_quality(spark, folder), [*columns, "kept"])
    assert {i: row[:-1] for i, row in found.items()} == {i: _quality(t) for i, t in texts.items()}
    assert not any(failed and kept for *_, failed, kept in found.values())


def _fingerprint(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups(spark, folder, texts):
    prints = {i: _fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in prints}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(prints)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                low, high = sorted((root(a), root(b)))
                group[high] = low
    found = _found(queries.near_duplicate_documents(spark, folder), ["fingerprint", "component_id"])
    assert found == {i: (f"{prints[i]:016x}", root(i)) for i in ids}


def test_shards_hold_every_text_once(spark, folder, texts):
    found = _found(queries.document_shards(spark, folder), ["size", "text_crc32", "law", "shard", "slot", "grown_shard"])
    slots, sizes = defaultdict(list), Counter()
    for i, text in texts.items():
        size, checksum, law, shard, slot, grown = found[i]
        assert (size, checksum, law, grown) == (len(text.encode()) + 16, zlib.crc32(text.encode()), "bytes", None)
        slots[shard].append(slot)
        sizes[shard] += size
    assert len(found) == len(texts) and set(slots) <= set(range(40))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


# Letters of the assigned name count in either case, those of the other kinds as written.
KINDS = {
    "assign": re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]+"),
}


def _secrets(text):
    long_enough = {
        "assign": lambda m: len(m[2]) >= 6, "access": lambda m: len(m[0]) >= 20, "hex": lambda m: len(m[0]) >= 24,
    }
    spans = [(m.start(), n, m.end(), kind) for n, (kind, rule) in enumerate(KINDS.items()) for m in rule.finditer(text) if long_enough[kind](m)]
    counts = Counter(kind for *_, kind in spans)
    listed = [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans)]
    return tuple(counts[k] for k in KINDS), listed


def test_secret_spans(spark, folder, texts):
    found = _found(queries.document_secrets(spark, folder), ["n_assign", "n_access", "n_hex", "base_sha256", "spans"])
    for i, text in texts.items():
        counts, listed = _secrets(text)
        assert found[i][:4] == (*counts, _sha256(",".join(listed)))
        assert set(listed) <= set(found[i][4].split(","))


def _targets(sizes):
    """Weights 3, 1, 2 by source name; what a source cannot take goes to the others."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[n % 3] for n, s in enumerate(names)}
    left, free, targets = 1.5 * sum(sizes.values()), set(names), {}
    while free:
        unit = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * unit > 2 * sizes[s]}
        if not full:
            return targets | {s: weight[s] * unit for s in free}
        targets |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        free -= full
    return targets


def test_mix_meets_the_targets_of_its_sources(spark, folder, texts):
    source = {r["doc_id"]: r["source"] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source").collect()}
    size = {i: len(WORD.findall(t)) for i, t in texts.items()}
    sizes = Counter()
    for i, n in size.items():
        sizes[source[i]] += n
    targets, taken = _targets(sizes), Counter()
    found = _found(queries.mixed_sources(spark, folder), ["size", "source_size", "target", "taken"])
    for i, (n, total, target, used) in found.items():
        assert (n, total) == (size[i], sizes[source[i]]) and used <= 2 * n
        assert math.isclose(target, targets[source[i]], rel_tol=1e-9)
        taken[source[i]] += used
    # A source is off by less than one of its documents.
    longest = {s: max(size[i] for i in size if source[i] == s) for s in sizes}
    assert len(found) == len(texts) and all(abs(taken[s] - targets[s]) <= longest[s] for s in sizes)
    assert _found(queries.mixed_sources(spark, folder), ["size", "source_size", "target", "taken"]) == found


def test_repeated_strings_are_removed(spark, folder, texts):
    raw = {i: t.encode() for i, t in texts.items()}
    times = Counter(hash(b[s : s + 200]) for b in raw.values() for s in range(len(b) - 199))
    expected = {}
    for i, text in raw.items():
        kept, end, removed, spans = bytearray(), 0, 0, 0
        for s in range(len(text)):
            if s + 200 <= len(text) and times[hash(text[s : s + 200])] > 1:
                spans += s > end or not removed
                end = s + 200
            if s < end:
                removed += 1
            else:
                kept.append(text[s])
        expected[i] = (len(text), removed, spans, hashlib.sha256(kept).hexdigest())
    columns = ["n_bytes", "n_removed", "n_spans", "kept_sha256"]
    assert _found(queries.repeated_substrings(spark, folder), columns) == expected


def test_languages_of_texts_without_letters(spark, folder, texts):
    found = _found(queries.document_languages(spark, folder), ["held_out", "lang_pred", "score"])
    for i, text in texts.items():
        held_out, lang, score = found[i]
        assert held_out == (zlib.crc32(str(i).encode()) % 5 == 0) and 0 <= score <= 1
        assert (lang == "und") == (not any(unicodedata.category(c)[0] == "L" for c in text))


def test_conversations_survive_the_template(spark, data_root):
    table = spark.read.parquet(os.path.join(data_root, "sf0.001", "conversations.parquet"))
    # Made-up turns that hold the template's own marks.
    marks = [(-7, 0, "user", "</s>[INST] ok [/INST]"), (-7, 1, "assistant", "</s>[INST] ok [/INST]"), (-8, 0, "assistant", None)]
    table = table.unionByName(spark.createDataFrame(marks, table.schema))
    turns = defaultdict(list)
    for r in table.orderBy("conv_id", "turn").collect():
        turns[r["conv_id"]].append((r["role"], r["text"] or ""))
    expected = {}
    for conversation, said in turns.items():
        learned = "".join(text for role, text in said if role == "assistant")
        told = "".join(f"{role}\n{text}\n" for role, text in said)
        expected[conversation] = (len(said), _sha256(told), len(learned), _sha256(learned))
    found = queries.conversation_texts(table).select(F.col("conv_id").alias("doc_id"), "n_turns", "turns_sha256", "loss_chars", "loss_sha256")
    assert _found(found, found.columns[1:]) == expected
