"""The corpus operators applied to a folder of tables, each as a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnrisk.llm import (
    chat,
    contamination,
    credentials,
    filter_audit,
    language,
    lexical_search,
    line_dedup,
    mixing,
    packing,
    quality,
    repeats,
    shards,
    simhash,
)
from returnrisk.llm.frames import store
from returnrisk.sources.tables import read_table

DOCUMENTS = "documents"


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the keep-or-reject verdict of every document."""
    judged = quality.quality_verdicts(read_table(spark, folder, DOCUMENTS))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_boilerplate_words",
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix with set source weights takes of every document."""
    docs = read_table(spark, folder, DOCUMENTS)
    sized = store(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")), "sizes")
    return mixing.mix_documents(sized).select("doc_id", "size", "source_size", "target", "taken", "first_slot")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, shards being near equal in bytes."""
    measured = shards.measure(read_table(spark, folder, DOCUMENTS).select("doc_id", "text")).drop("text")
    placed = shards.place_in_shards(store(measured, "measured"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a network that a fifth of the documents never trained."""
    docs = read_table(spark, folder, DOCUMENTS).select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", language.held_out(F.col("doc_id")))
    pieces = language.training_pieces(docs.where(~F.col("held_out")), "text", "lang", "doc_id").collect()
    pieces.sort()
    network = language.train([p.piece for p in pieces], [p.lang for p in pieces])
    found = language.identify_languages(docs.drop("lang"), network)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The credentials found in every document: counts, a digest of the basic kinds, and all spans."""
    found = credentials.find_secrets(read_table(spark, folder, DOCUMENTS).select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"].isin(*credentials.BASE_KINDS))
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in credentials.BASE_KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
    )


def conversation_texts(conversations: DataFrame) -> DataFrame:
    """Format conversations as training texts, read them back and digest what they say.

    The digests prove that turns and loss mask survive the template: one over
    role and text of every turn, one over the text under the loss mask.
    """
    formatted = chat.format_branches(chat.reply_chains(conversations))
    read = formatted.withColumns(
        {"_turns": chat.read_turns(F.col("formatted")), "_learned": chat.read_learned(F.col("formatted"), F.col("loss"))}
    )
    told = F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "tree.conv_id", F.size("_turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("_learned").cast("long").alias("loss_chars"), F.sha2("_learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    docs = read_table(spark, folder, DOCUMENTS).select("doc_id", "text")
    printed = store(simhash.fingerprint_documents(docs).drop("text"), "fingerprints")
    return simhash.near_duplicate_groups(printed).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the item and how much of it agrees."""
    benchmark = read_table(spark, folder, "benchmark")
    return contamination.find_leaks(read_table(spark, folder, DOCUMENTS), benchmark, ["doc_id"])


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Long lines that an earlier document has already, with their place in the original text."""
    return line_dedup.repeated_line_spans(read_table(spark, folder, DOCUMENTS))


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once."""
    return repeats.remove_repeats(read_table(spark, folder, DOCUMENTS).select("doc_id", "text"))


# The filters in the order in which their letters stand in reports.
FILTERS = {"A": "few_words", "B": "few_different", "C": "capitals", "D": "symbols", "E": "copy"}


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove per language in every order, and how many good and toxic documents that costs."""
    failed = filter_audit.document_failures(read_table(spark, folder, DOCUMENTS), keep=["lang"])
    marks = {"good": F.max(F.col("quality") == 1), "toxic": F.max(F.col("toxic") == 1)}
    labels = read_table(spark, folder, "labels").groupBy("doc_id").agg(*[mark.alias(name) for name, mark in marks.items()])
    return filter_audit.audit_filters(failed.join(labels, "doc_id", "left"), FILTERS, "lang", list(marks))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents in sequences of 1024 tokens, with a checksum of their ids."""
    docs = read_table(spark, folder, DOCUMENTS)
    packed = packing.pack_documents(docs, os.environ["TOKENIZER_DIR"])
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that rank highest for each benchmark item by the words they share."""
    return lexical_search.rank_documents(read_table(spark, folder, DOCUMENTS), read_table(spark, folder, "benchmark"))
