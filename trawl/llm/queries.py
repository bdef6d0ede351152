"""Corpus jobs over the tables documents, labels, benchmark and pages.

Each function takes (spark, base folder) and applies one operator, with its
production settings, to every row and every whole text of its tables.
Tokenizer files are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from trawl.llm import decontamination, filter_audit, hilbert_shards, language_profiles, mixing, packing, quality_ranking, rule_cascade, simhash, token_alignment, token_counts, toxicity, url_rules
from trawl.llm.texts import remainder
from trawl.session import scratch_path

CONTEXT_TOKENS = 4096
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def read(spark: SparkSession, base: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    tokens = token_counts.token_count(F.col("text"), tokenizer_file("piece_bpe_32k.model"))
    counted = read(spark, base, "documents").select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), tokens.alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def _judged(documents: DataFrame, held_out, score, threshold: float) -> DataFrame:
    scored = documents.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document, learnt from four fifths of the labels."""
    documents, held_out = read(spark, base, "documents"), remainder(F.col("doc_id"), 5) == 0
    model = quality_ranking.fit_quality(documents, read(spark, base, "labels"), ~held_out)
    return _judged(documents, held_out, quality_ranking.quality_score(documents["text"], model), quality_ranking.CUT_SCORE)


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of every document, learnt from four fifths of the labels."""
    documents, held_out = read(spark, base, "documents"), remainder(F.col("doc_id"), 5) == 0
    model = toxicity.fit_toxicity(documents, read(spark, base, "labels"), ~held_out)
    return _judged(documents, held_out, toxicity.toxicity_score(documents["text"], model), 0.5)


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document, learnt from two thirds of them."""
    documents, held_out = read(spark, base, "documents"), remainder(F.col("doc_id"), 3) == 1
    profiles = language_profiles.fit_languages(documents, ~held_out)
    found = documents.select("doc_id", held_out.alias("held_out"), language_profiles.language(documents["text"], profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold a benchmark item, with the place and the number of word edits."""
    documents = read(spark, base, "documents")
    hits = decontamination.benchmark_hits(documents["text"], read(spark, base, "benchmark"))
    found = documents.select("doc_id", F.inline(hits))
    return found.select("doc_id", F.col("item").alias("item_id"), "edits", "first_word", "last_word")


def page_url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Allow or block every page URL: by host rule, else by rules mined from quality labels.

    A page's label is the one of the document with its id.
    """
    pages = read(spark, base, "pages")
    unwanted = read(spark, base, "labels").select(F.col("doc_id").alias("page_id"), (F.col("quality") == 0).alias("unwanted"))
    labelled = pages.select("page_id", "url").join(unwanted, "page_id").select("url", "unwanted")
    mined = url_rules.mine_rules(labelled)
    url = F.col("url")
    parts = pages.select("page_id", url_rules.host_of(url).alias("host"), url_rules.path_of(url).alias("path"), url_rules.matches_rules(url, mined).alias("unwanted"))
    ruled = parts.withColumn("rule", url_rules.host_rule(F.col("host"), F.col("path"), URL_RULES))
    verdict = F.coalesce(*[F.when(F.col("rule") == rule, v) for rule, v in URL_RULES.items()], F.when(F.col("unwanted"), "block").otherwise("allow"))
    return ruled.select("page_id", "host", "path", "rule", verdict.alias("verdict"))


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read(spark, base, "documents"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Every piece of every document, placed in training sequences of 2,048 tokens."""
    pieces = packing.pack_documents(read(spark, base, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"), "sequence_id", F.col("offset").cast("long").alias("offset"))


def document_rules(spark: SparkSession, base: str) -> DataFrame:
    """Text statistics of every document and the verdict of the quality rules."""
    judged = rule_cascade.judge_texts(read(spark, base, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """All documents in eight shards of equal row counts, written in Hilbert order."""
    written = hilbert_shards.write_shards(read(spark, base, "documents"), scratch_path(spark, "shards"), 8, ["n_chars", "lang", "source"])
    text = F.coalesce("text", F.lit(""))
    return written.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_mix(spark: SparkSession, base: str) -> DataFrame:
    """Words that each document gives to a training mix with set shares of its sources."""
    mixed = mixing.mix_sources(read(spark, base, "documents"), weights=(3, 1, 2), share=1.5, most=2)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_alignment(spark: SparkSession, base: str) -> DataFrame:
    """How two tokenizers cut every document, scored by how often their tokens correspond in the corpus."""
    digest = lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256))
    aligned, _ = token_alignment.align_corpus(read(spark, base, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"), groups=digest)
    links = F.col("n_a") + F.col("n_b") - F.col("n_groups")
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", links.alias("n_links"), "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def filter_interactions(spark: SparkSession, base: str) -> DataFrame:
    """What each quality filter removes at every step of every order of the filters, by source."""
    return filter_audit.audit_filters(read(spark, base, "documents"), read(spark, base, "labels"))
