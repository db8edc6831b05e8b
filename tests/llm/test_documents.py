"""Corpus operators on small made-up documents, compared with plain Python versions."""

import hashlib
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from returnrisk.llm import contamination, credentials, line_dedup, mixing, quality, repeats, shards, simhash

COLUMNS = "doc_id long, text string, source string, size string, slot string, kept string"


def _words(rnd, n):
    return [rnd.choice("aeiou") + "".join(rnd.choices("bcdfgklmnprst", k=rnd.randint(2, 6))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies, near copies, shared lines, and odd rows; extra columns have clashing names."""
    rnd = random.Random(3)
    texts = ["\n".join(" ".join(_words(rnd, 30)) for _ in range(rnd.randint(1, 8))) for _ in range(60)]
    shared = " ".join(_words(rnd, 60))
    texts += [texts[0]] * 5 + [texts[1].replace(texts[1].split()[9], "changed")]
    texts += [f"{t}\n{shared}\nend {i}" for i, t in enumerate(texts[2:12])]
    texts += [None, "", " \n\t", "Émile ñ", "ab " * 400, "x" * 900, " ".join(_words(rnd, 20_000))]
    out = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "a", "b", "c") for i, t in enumerate(texts)]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def test_text_statistics(docs, rows):
    got = {r["doc_id"]: r for r in quality.text_statistics(docs).collect()}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        counts = Counter(windows)
        covered = {j for i, w in enumerate(windows) if counts[w] > 1 for j in range(i, i + 8)}
        r = got[doc_id]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))


def test_boilerplate_is_removed_and_copies_are_not(spark):
    rnd = random.Random(4)
    notice = "all rights are reserved by the made up publisher"
    own = [" ".join(_words(rnd, 40)) for _ in range(60)]
    rows = [(i, f"{t}\n{notice}") for i, t in enumerate(own)] + [(100 + i, f"{own[0]}\nsame") for i in range(60)]
    rows += [(200, f"{notice}\nonly few words"), (200, f"{notice}\nonly few words")]
    table = spark.createDataFrame([(*r, "host") for r in rows], "doc_id long, text string, source string")
    kept = {r["doc_id"]: r["text"] for r in quality.filter_documents(table).collect()}
    assert kept == {i: t for i, t in enumerate(own)} | {100 + i: f"{own[0]}\nsame" for i in range(60)}


@pytest.mark.parametrize("further", [1, 5])
def test_boilerplate_is_found_whatever_its_hash(spark, further):
    rnd = random.Random(6)
    # Made-up documents of 20 hosts, each with a notice that its 40 documents share; the other lines are their own.
    notices = [" ".join(_words(rnd, 9)) for _ in range(20)]
    own = lambda: [" ".join(_words(rnd, 8)) for _ in range(further)]
    rows = [("\n".join([notice, *own()]), notice) for notice in notices for _ in range(40)]
    table = spark.createDataFrame(rows, "text string, source string")
    lines = table.select("text", quality.line_entries(F.col("text"), F.col("source")).alias("_lines"))
    assert quality.boilerplate_lines(lines).count() == len(notices)


def test_copies_do_not_hide_boilerplate(spark):
    rnd = random.Random(7)
    # Made-up documents: near copies of one, and fewer unrelated ones, share a notice.
    notice, copied = " ".join(_words(rnd, 9)), [" ".join(_words(rnd, 8)) for _ in range(9)]
    texts = ["\n".join([notice, *copied, f"only {w}"]) for w in _words(rnd, 160)]
    texts += [f"{notice}\n{' '.join(_words(rnd, 30))}" for _ in range(35)]
    table = spark.createDataFrame([(t, "host") for t in texts], "text string, source string")
    cleaned = sorted(r["text"] for r in quality.filter_documents(table).collect())
    assert cleaned == sorted(t.removeprefix(notice + "\n") for t in texts)


def test_depleted_pages_go(spark):
    rnd = random.Random(11)
    line = lambda n: " ".join(_words(rnd, n))
    # Made-up pages of one host with five common lines and few words of their own; one notice comes with tabs, too.
    template = [line(20) for _ in range(5)]
    pages = ["\n".join([*template, line(15)]) for _ in range(100)]
    notice = line(9)
    others = [f"{line(40)}\n{notice if i % 2 else notice.replace(' ', chr(9) + ' ', 1)}" for i in range(60)]
    copies = ["\n".join(line(12) for _ in range(4))] * 50
    rows = [(t, host) for host, texts in (("a", pages), ("b", others), ("c", copies)) for t in texts]
    kept = quality.filter_documents(spark.createDataFrame(rows, "text string, source string")).collect()
    assert sorted(r["text"] for r in kept) == sorted([t.split("\n")[0] for t in others] + copies)


def test_near_duplicate_groups_equal_all_pairs(docs, rows):
    prints = {i: simhash.fingerprint(t) for i, t, *_ in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
    printed = simhash.fingerprint_documents(docs.select("doc_id", "text"))
    got = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicate_groups(printed).collect()}
    assert got == group
    kept = simhash.drop_near_duplicates(docs.unionByName(docs))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group.values()))


def test_groups_with_null_or_equal_ids_each_keep_a_document(spark):
    rnd = random.Random(8)
    texts = [" ".join(_words(rnd, 40)) for _ in range(6)]
    rows = list(zip([None, None, None, 5, 5, 6], texts, strict=True))
    table = spark.createDataFrame(rows + rows[:4], "doc_id long, text string")
    assert sorted(r["text"] for r in simhash.drop_near_duplicates(table).collect()) == sorted(texts)


def test_golay_keys_find_every_pair_within_four_bits():
    import numpy as np

    draw = np.random.default_rng(2)
    left = draw.integers(-(1 << 63), (1 << 63) - 1, 4000)
    flips = np.array([sum(1 << int(b) for b in draw.choice(64, draw.integers(0, 5), replace=False)) for _ in left], dtype=np.uint64)
    right = (left.view(np.uint64) ^ flips).view(np.int64)
    errors = simhash._nearby_errors()
    for a, b in zip(simhash.link_keys(left, errors), simhash.link_keys(right, errors), strict=True):
        assert np.intersect1d(a, b).size


@pytest.mark.parametrize("crowd", [repeats.CROWD, 2])
@pytest.mark.parametrize("keep_first", [False, True])
def test_repeated_strings_equal_brute_force(docs, rows, monkeypatch, crowd, keep_first):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    texts = {i: (t or "").encode() for i, t, *_ in rows}
    counts = Counter(b[k : k + 200] for b in texts.values() for k in range(len(b) - 199))
    expected, seen = {}, set()
    for i, data in sorted(texts.items()):
        gone = bytearray(len(data))
        for k in range(len(data) - 199):
            string = data[k : k + 200]
            if counts[string] > 1 and (string in seen or not keep_first):
                gone[k : k + 200] = b"\1" * 200
            seen.add(string)
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        expected[i] = sum(gone), hashlib.sha256(kept).hexdigest()
    found = repeats.remove_repeats(docs, keep_first=keep_first).collect()
    assert {r["doc_id"]: (r["n_removed"], r["kept_sha256"]) for r in found} == expected


def test_previous_factors_equal_brute_force():
    import numpy as np

    rnd = random.Random(12)
    for _ in range(200):
        strings = ["".join(rnd.choices("ab", k=6)) for _ in range(rnd.randint(1, 30))]
        factor, source = repeats.previous_factors(np.array([list(s.encode()) for s in strings], dtype=np.uint8))
        agree = lambda a, b: len(os.path.commonprefix([a, b]))
        assert factor.tolist() == [max((agree(s, e) for e in strings[:i]), default=0) for i, s in enumerate(strings)]
        assert all(j < i and agree(strings[i], strings[j]) == f for i, (j, f) in enumerate(zip(source, factor)) if f)


def test_repeats_keep_ids_of_any_kind_and_cut_long_texts_in_slices(spark, monkeypatch):
    rnd = random.Random(13)
    monkeypatch.setattr(repeats, "SLICE_BYTES", 300)
    shared = " ".join(_words(rnd, 120))
    texts = [f"{' '.join(_words(rnd, 30))} {i} {shared} {i} {' '.join(_words(rnd, 30 + i))}" for i in range(3)]
    for kind, ids in (("string", ["a", None, None]), ("long", [4, None, None])):
        found = repeats.remove_repeats(spark.createDataFrame(list(zip(ids, texts)), f"doc_id {kind}, text string")).collect()
        assert Counter(r["doc_id"] for r in found) == Counter(ids)
        # The spaces around the passage are shared as well.
        assert [r["n_removed"] for r in found] == [len(shared) + 2] * 3


def test_earlier_lines_stay(docs, rows):
    texts = {i: t for i, t, *_ in rows}
    seen, expected = set(), set()
    for i, t in texts.items():
        for digest, start, end in line_dedup.long_lines(t):
            expected |= {(i, start, end)} if digest in seen else set()
            seen.add(digest)
    assert expected and {tuple(r) for r in line_dedup.repeated_line_spans(docs).collect()} == expected


def test_repeated_sentences_inside_longer_lines_go(spark):
    rnd = random.Random(9)
    sentence = lambda n: " ".join(_words(rnd, n)) + "."
    # Made-up sentences; the last of the passage is too short to count alone.
    passage = " ".join(sentence(n) for n in (9, 20, 4))
    texts = [f"{sentence(12)} {passage} {sentence(8)}" for _ in range(3)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r["doc_id"], texts[r["doc_id"]][r["start"] : r["end"]].strip()) for r in line_dedup.repeated_line_spans(table).collect()}
    assert found == {(1, passage), (2, passage)}


def test_repeated_blocks_of_short_lines_go(spark):
    rnd = random.Random(10)
    # Made-up verse, and a short line that recurs alone.
    verse, alone = "\n".join(" ".join(_words(rnd, 6)) for _ in range(7)), " ".join(_words(rnd, 6))
    texts = [f"{' '.join(_words(rnd, 5))}\n{verse}\n{' '.join(_words(rnd, 5))}\n{alone}" for _ in range(3)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r["doc_id"], texts[r["doc_id"]][r["start"] : r["end"]]) for r in line_dedup.repeated_line_spans(table).collect()}
    assert found == {(1, verse), (2, verse)}


def test_leaks_survive_replaced_words(spark):
    rnd = random.Random(5)
    items = [_words(rnd, n) for n in (12, 30, 60, 5)]
    changed = ["other" if i % 8 == 3 else w.upper() for i, w in enumerate(items[1])]
    texts = [items[0], _words(rnd, 40) + changed + _words(rnd, 9), items[2], _words(rnd, 80), items[3]]
    table = spark.createDataFrame([(i, ", ".join(t)) for i, t in enumerate(texts)] + [(9, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(7, None)], "item_id long, text string")
    leaks = contamination.find_leaks(table, benchmark, ["doc_id"]).collect()
    assert {(r["doc_id"], r["item_id"]) for r in leaks} == {(0, 0), (1, 1), (2, 2)}
    assert {r["doc_id"] for r in contamination.drop_contaminated(table, benchmark).collect()} == {3, 4, 9}


def test_shards_are_even_and_gapless(docs, rows):
    got = shards.shard_documents(docs.unionByName(docs), shards=4)
    assert sorted(got.columns) == sorted([*docs.columns, "shard", "text_crc32"])
    found = got.collect()
    assert len(found) == 2 * len(rows)
    largest = 2 * max(r["size"] for r in found)  # repeated rows stay together
    fair = sum(r["size"] for r in found) / 4
    for shard in range(4):
        own = [r for r in found if r["shard"] == shard]
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - fair) <= largest


def test_mix_meets_its_targets(docs, rows):
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    found = mixing.mix_documents(sized, block_words=64).collect()
    assert len(found) == len(rows)
    total = sum(r["size"] for r in found)
    assert abs(sum(r["taken"] for r in found) - 1.5 * total) <= 4
    for source in {r["source"] for r in found}:
        own = [r for r in found if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1
        assert all(r["taken"] <= 2 * r["size"] for r in own)
    mixed = Counter(r["doc_id"] for r in mixing.mixed_corpus(docs).collect())
    assert max(mixed.values()) == 2 and mixing.mixed_corpus(docs).columns == docs.columns
    # Every row twice, and twice as much may be taken of each source: the mix begins all four copies.
    again = Counter(r["doc_id"] for r in mixing.mixed_corpus(docs.union(docs), mix_share=2).collect())
    assert again == {r["doc_id"]: 4 for r in found if r["size"]}


def test_mixed_corpus_has_target_shares_throughout(spark):
    # Invented texts of ten words; one source holds most of them.
    texts = [(i, f"{i} " * 10, "abc"[min(i % 10, 2)]) for i in range(3000)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string")
    mixed = [r["source"] for r in mixing.mixed_corpus(docs, block_words=20).collect()]
    whole = Counter(mixed)
    for end in range(500, len(mixed), 500):
        assert all(abs(n / end - whole[s] / len(mixed)) < 0.02 for s, n in Counter(mixed[:end]).items())


def test_scanner_agrees_with_regular_expressions():
    rnd = random.Random(1)
    # Made-up pieces of credentials.
    parts = ["token", "secret", "PassWord", "api_key", "=", ":", " ", "'", '"', "abc", "AKIA", "0123456789abcdef", "Z", "é", "ghp_", "eyJ", "."]
    scanner = credentials.scanner()
    for _ in range(5000):
        text = "".join(rnd.choices(parts, k=rnd.randint(0, 25)))
        found = [
            (m.start(), i, m.end()) for i, rule in enumerate(credentials.RULES)
            for m in re.finditer(rule.pattern, text) if len(m[rule.part]) >= rule.least
        ]
        assert scanner.spans(text) == [(credentials.RULES[i].kind, a, b) for a, i, b in sorted(found)]
    assert scanner.spans(None) == []


def test_empty_tables(spark, empty):
    benchmark = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    results = [
        quality.filter_documents(empty), simhash.drop_near_duplicates(empty), contamination.drop_contaminated(empty, benchmark),
        mixing.mixed_corpus(empty), shards.shard_documents(empty), repeats.remove_repeats(empty),
        line_dedup.repeated_line_spans(empty), credentials.find_secrets(empty),
    ]
    assert [r.count() for r in results] == [0] * len(results)
