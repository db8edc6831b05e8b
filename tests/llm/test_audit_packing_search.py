"""Filter audit, sequence packing and lexical search against plain Python versions."""

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from returnrisk.llm import filter_audit, lexical_search, packing, queries

COLUMNS = "doc_id long, text string, lang string, start string, length string, score string"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with copies, one third of one length, and odd rows; extra columns have clashing names."""
    rnd = random.Random(5)
    word = lambda: "".join(rnd.choices("aeioubcdk", k=rnd.randint(1, 4)))
    texts = [" ".join(word() for _ in range(rnd.choice([3, 150, 230, 700]))) for _ in range(60)]
    texts += [texts[1]] * 30 + [texts[0]] * 4
    texts += [None, "", " \n\t", "ÉMILE émile ñ_ñ \x7fA", "A B C", "$ 5 & more", "ab " * 400, "x" * 900, "</s> <|endoftext|>  end", texts[2] * 9]
    return [(i if i % 13 else None, t, rnd.choice(["en", "de", None]), "a", "b", "c") for i, t in enumerate(texts, 1)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def _failures(rows):
    """Per document: part, failed filters in the order of their letters."""
    first = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    for doc_id, text, lang, *_ in rows:
        body = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", body)
        yield doc_id, lang or "", (
            len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", body)) > 3 * len(body),
            bool(re.search(r"[#$%&*|]", body)), doc_id is not None and first[body] < doc_id,
        )


def _audit(rows, labels):
    failed = list(_failures(rows))
    out = {}
    for part in {p for _, p, _ in failed}:
        members = [(i, f) for i, p, f in failed if p == part]
        removed_in_all = Counter()
        for order in permutations(range(5)):
            left = members
            for step, item in enumerate(order, 1):
                gone = [m for m in left if m[1][item]]
                left = [m for m in left if not m[1][item]]
                removed_in_all[item] += len(gone)
                out[part, "".join("ABCDE"[i] for i in order), step] = [
                    len(left), len(gone), sum(f[item] for _, f in members) - len(gone),
                    sum(f[item] and sum(f) == 1 for _, f in members),
                    sum(labels.get(i, (0, 0))[0] == 1 for i, _ in gone), sum(labels.get(i, (0, 0))[1] == 1 for i, _ in gone), item,
                ]
        for (p, *_), row in out.items():
            if p == part:
                row[-1] = removed_in_all[row[-1]]
    return {key: tuple(row) for key, row in out.items()}


def _reported(audit):
    return {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in audit.collect()}


def test_audit_equals_applying_the_filters(docs, rows):
    failed = filter_audit.document_failures(docs, keep=["lang"]).withColumns(
        {"good": F.col("doc_id") % 3 == 0, "toxic": F.col("doc_id") % 7 == 0}
    )
    labels = {i: (int(i % 3 == 0), int(i % 7 == 0)) for i, *_ in rows if i is not None}
    assert _reported(filter_audit.audit_filters(failed, queries.FILTERS, "lang", ["good", "toxic"])) == _audit(rows, labels)


@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
def test_audit_of_a_folder(spark, request, folder):
    folder = request.getfixturevalue(folder)
    table = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang").collect()]
    labels = {r["doc_id"]: (r["quality"], r["toxic"]) for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    assert _reported(queries.document_filter_audit(spark, folder)) == _audit(table, labels)


def test_every_order_occurs_once():
    for count in range(1, 6):
        order, seen = list(range(count)), {tuple(range(count))}
        for at in filter_audit.neighbour_swaps(count):
            order[at : at + 2] = order[at + 1], order[at]
            seen.add(tuple(order))
        assert len(seen) == math.factorial(count) == len(filter_audit.neighbour_swaps(count)) + 1


def _tokens(text, tokenizer):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found.encode_special_tokens = True
    return found


def _check_packing(pieces, texts, tokenizer, group_documents):
    """Each document comes back whole, sequences are filled without gaps, and little is padded."""
    sequences, parts = defaultdict(list), defaultdict(list)
    for owner, start, size, total, sequence, offset in pieces:
        sequences[sequence].append((offset, size))
        parts[owner].append((start, size, total))
    used = []
    for places in sequences.values():
        end = 0
        for offset, size in sorted(places):
            assert offset == end and size > 0
            end += size
        assert end <= 1024
        used.append(end)
    for owner, text in texts:
        count = len(_tokens(text, tokenizer))
        end = 0
        for start, size, total in sorted(parts.pop(owner)):
            assert (start, total) == (end, count)
            end += size
        assert end == count
    assert not parts
    padding = sum(1024 - n for n in used if n & (n - 1))
    groups = max(1, -(-len(texts) // group_documents))
    assert padding <= 1024 * groups + packing.MIN_CUT * len(used)


def test_packing_gives_back_every_document(spark, rows, tokenizer):
    unique = [(i, *row[1:]) for i, row in enumerate(rows)]
    packed = packing.pack_documents(spark.createDataFrame(unique, COLUMNS), os.environ["TOKENIZER_DIR"], group_documents=40).collect()
    pieces = [(r["doc_id"], r["start"], r["length"], r["doc_tokens"], r["sequence_id"], r["offset"]) for r in packed]
    _check_packing(pieces, [r[:2] for r in unique], tokenizer, 40)
    ids = defaultdict(bytes)
    for r in sorted(packed, key=lambda r: r["start"]):
        ids[r["doc_id"]] += bytes(r["ids"])
    for doc_id, text, *_ in unique:
        assert ids[doc_id] == b"".join(i.to_bytes(4, "little") for i in _tokens(text, tokenizer))


def test_packing_a_folder(spark, odd_tables, tokenizer):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{odd_tables}/documents.parquet").collect()}
    rows = queries.packed_sequences(spark, odd_tables).collect()
    _check_packing([(r[0], r[1], r[2], r[4], r[5], r[6]) for r in rows], list(texts.items()), tokenizer, packing.GROUP_DOCUMENTS)
    for r in rows[::50]:
        ids = _tokens(texts[r["doc_id"]], tokenizer)[r["start"] : r["start"] + r["length"]]
        assert r["ids_crc32"] == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))


def test_repeated_rows_and_null_ids_are_packed(spark, docs, rows, tokenizer):
    packed = packing.pack_documents(docs.unionByName(docs), os.environ["TOKENIZER_DIR"], group_documents=16)
    total = sum(len(_tokens(text, tokenizer)) for _, text, *_ in rows)
    assert packed.agg(F.sum("length")).first()[0] == 2 * total


def test_encoder_takes_endless_white_space(tokenizer):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        encode = packing.Encoder(f.read(), tokenizer.to_str())
    for text in (" " * 1_500_000 + "a", "x" * 50_000, "don't  stop\t now\n\n 12 é中文 🙂"):
        assert encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_first_fit_decreasing_uses_the_first_bin_with_room():
    rnd = random.Random(1)
    pieces = [(i, 0, rnd.randint(1, 100)) for i in range(200)]
    bins = []
    for piece in sorted(pieces, key=lambda p: -p[2]):
        place = next((b for b in bins if sum(p[2] for p in b) + piece[2] <= 100), None)
        if place is None:
            bins.append(place := [])
        place.append(piece)
    assert packing.first_fit_decreasing(pieces, 100) == bins


def _ranking(texts, items, best=50):
    """Scores of all documents for all items, from the formula."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    bags = [(i, Counter(split(t))) for i, t in texts]
    documents = sum(bool(b) for _, b in bags)
    length = sum(b.total() for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for t, n in df.items()}
    out = []
    for item, body in items:
        wanted = set(split(body))
        scores = []
        for doc, bag in bags:
            m = 50 + 50 * bag.total() * documents // length
            score = sum(weight[t] * (10**9 * bag[t] // (1000 * bag[t] + 20 * m)) for t in wanted if t in bag)
            if score > 0:
                scores.append((-score, doc is None, doc or 0, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, _, doc) in enumerate(sorted(scores)[:best], 1)]
    return out


def test_search_equals_scoring_every_document(spark, docs, rows, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_ROWS", 20)
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", 3)
    items = [(i, rows[i * 7][1]) for i in range(9)] + [(20, "nothing-like-it"), (21, None), (22, "Émile ab 5"), (None, "a b c")]
    table = spark.createDataFrame(items, "item_id long, text string")
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    for best in (50, 5):
        got = sorted(map(tuple, lexical_search.rank_documents(docs, table, best=best).collect()), key=key)
        assert got == sorted(_ranking([r[:2] for r in rows], items, best), key=key)
    # In several passes over the documents the result is the same.
    monkeypatch.setattr(lexical_search, "PASS_ITEMS", 4)
    assert sorted(map(tuple, lexical_search.rank_documents(docs, table, best=5).collect()), key=key) == got


@pytest.mark.parametrize("folder", ["tables", "odd_tables"])
def test_search_in_a_folder(spark, request, folder):
    folder = request.getfixturevalue(folder)
    read = lambda name, key: [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(key, "text").collect()]
    expected = _ranking(read("documents", "doc_id"), read("benchmark", "item_id"))
    assert sorted(map(tuple, queries.benchmark_search(spark, folder).collect())) == sorted(expected)


def test_empty_tables(spark, empty):
    failed = filter_audit.document_failures(empty, keep=["lang"])
    assert filter_audit.audit_filters(failed, queries.FILTERS, "lang").isEmpty()
    assert packing.pack_documents(empty, os.environ["TOKENIZER_DIR"]).isEmpty()
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical_search.rank_documents(empty, items).isEmpty()
    assert lexical_search.rank_documents(empty, items.limit(0)).isEmpty()
