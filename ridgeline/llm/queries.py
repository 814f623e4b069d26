"""Corpus jobs over the tables of a data folder, each ``job(spark, data_dir)``.

Every job applies one operator with its production settings to a whole table and returns one
row per document or page (the search for benchmark items: one per find). Long outputs such
as cleaned texts are given as SHA-256 digests, so that runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.llm.benchmark_search import find_contaminated
from ridgeline.llm.filter_audit import audit_text_filters
from ridgeline.llm.language_model import score_texts
from ridgeline.llm.line_runs import drop_repeated_lines
from ridgeline.llm.merkle_manifest import folded_root, proof_text, row_digest, with_proofs
from ridgeline.llm.ngram_join import near_duplicates
from ridgeline.llm.quality_net import score_quality
from ridgeline.llm.quality_votes import text_counts, with_quality
from ridgeline.llm.repeated_text import remove_repeated_text
from ridgeline.llm.secret_scan import KINDS, scan_secrets
from ridgeline.llm.source_mix import draw, sampling_probabilities, text_profile
from ridgeline.llm.toxicity import fit_toxicity, toxicity_score
from ridgeline.llm.url_filter import LOWER, UPPER, judge_urls
from ridgeline.session import checkpoint
from ridgeline.sources.tables import read_table

URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block",
             "net/fr/": "block"}


def _held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, by checksum of the id, whose labels are never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by known format, and all spans as ``kind:start:end``."""
    found = scan_secrets(read_table(spark, data_dir, "documents"))
    names = F.array(*[F.lit(k) for k in KINDS])
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(written(F.filter("spans", lambda s: s["kind"] < 3)).cast("binary"), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and how much of it."""
    return find_contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of every document, named by its smallest id."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to crawl each page's address: by rule, else by boosted trees."""
    return judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without lines that at least three documents hold."""
    cleaned = drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def document_quality_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document and whether the weighed rules keep it."""
    docs = read_table(spark, data_dir, "documents")
    counted = checkpoint(docs.select("doc_id", text_counts("text").alias("counts")), "quality_counts")
    return with_quality(counted).select("doc_id", "counts.n_words", "counts.word_chars", "counts.n_symbols", "counts.n_dup_lines",
                                        "counts.n_repeat_words", "base_failed", "kept", "quality")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = fit_toxicity(docs, labels.where(~_held_out()))
    scored = docs.select("doc_id", _held_out().alias("held_out"), toxicity_score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sample of half the tokens with tempered shares of source, language and topic."""
    docs = read_table(spark, data_dir, "documents")
    profiled = checkpoint(docs.select("doc_id", "source", "lang", F.xxhash64("text").alias("content"), text_profile("text").alias("p"))
                          .select("doc_id", "source", "lang", "content", "p.*"), "text_profiles")
    columns = ["source", "lang", "topic"]
    return draw(profiled, columns, sampling_probabilities(profiled, columns), F.col("doc_id"), F.col("content")).drop("content")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without passages of 100 bytes or more that start earlier in the corpus."""
    cleaned = remove_repeated_text(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The learnt quality score of every document."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    scored = score_quality(docs, labels.where(~_held_out()))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in the Merkle tree of its source and of the corpus, and whether its
    proof still leads to the root. To show that it detects changes, a fifth of the documents are
    checked with their text in lower case."""
    docs = read_table(spark, data_dir, "documents")
    leaf = lambda text: row_digest("doc_id", "source", "lang", "n_chars", text)
    changed = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    leaves = docs.select("doc_id", "source", leaf("text").alias("leaf"),
                         F.when(changed, leaf(F.translate("text", UPPER, LOWER))).alias("seen"))
    proofs = with_proofs(leaves, "source", "doc_id", "leaf").select(
        "row.doc_id", "row.leaf", "subroot", "root", F.sha2(proof_text("path").cast("binary"), 256).alias("proof_sha256"),
        folded_root(F.coalesce("row.seen", "row.leaf"), "path").alias("folded_root"))
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five text filters removes in every order of application, by source."""
    return audit_text_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def document_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of every document under a language model of nine tenths of the corpus."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scored = score_texts(read_table(spark, data_dir, "documents"), F.coalesce(~held_out, F.lit(True)))
    return scored.select("doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
