"""The corpus operators applied to whole tables of a folder.

Each function takes ``(spark, folder)`` and derives plain result columns from the
operator's own output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellguard.llm.decontamination import contamination
from cellguard.llm.html_extract import extract_main_text, train_shapes
from cellguard.llm.language_id import fold, identify_languages, train_language_model
from cellguard.llm.mixing import mixing_plan
from cellguard.llm.ngram_lm import score_texts
from cellguard.llm.packing import pack_documents
from cellguard.llm.phrases import mine_phrases
from cellguard.llm.quality_rules import judge_documents
from cellguard.llm.secret_scan import identifiers, random_strings, scan_secrets, train_ratio
from cellguard.llm.source_divergence import audit_sources
from cellguard.llm.topk_search import top_k, usable
from cellguard.llm.url_filter import judge_urls

URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]
END_TOKEN = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def secret_ratio(docs: DataFrame) -> list[float]:
    """The character models' ratio, trained on random strings and on identifiers made of the texts' words."""
    return train_ratio(random_strings(docs.sparkSession).unionByName(identifiers(docs)))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors, by integer inner product, of every fiftieth vector."""
    vectors = (_table(spark, folder, "embeddings").filter(usable(F.col("embedding")))
               .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector")))
    return top_k(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Block or allow every page by its URL."""
    return judge_urls(_table(spark, folder, "pages"), URL_RULES)


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by kind, all spans, and a digest of those the patterns found."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    spans = F.col("secret_spans")
    listed = lambda x: F.array_join(F.transform(x, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    return scan_secrets(docs, secret_ratio(docs)).select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(F.filter(spans, lambda s: s["kind"] != "model")), 256).alias("base_sha256"),
        listed(spans).alias("spans"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    return (extract_main_text(pages, train_shapes(pages))
            .select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge_documents(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rest_words")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    return pack_documents(_table(spark, folder, "documents"), tokenizer_path(), END_TOKEN).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = train_language_model(docs.filter(~held_out))
    return (identify_languages(docs, model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document, learnt from nine tenths of them."""
    docs = _table(spark, folder, "documents")
    return score_texts(docs, fold(F.col("doc_id"), 10) != 0).select(
        "doc_id", (~F.col("in_training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, repeats counted."""
    return mixing_plan(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in passages of the benchmark's items, and in which items."""
    return contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark")).select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.array_join("near_items", ",").alias("near_items"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 best phrases of two or three words of each language."""
    return mine_phrases(_table(spark, folder, "documents"))


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ, and which terms set each apart."""
    return audit_sources(_table(spark, folder, "documents"))
