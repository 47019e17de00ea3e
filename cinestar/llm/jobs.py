"""Runnable jobs over the text tables: each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestar.llm import (bpe, context_tree, conversation_trie, decontaminate, html_blocks, jaccard_join, order_minhash,
                          private_data, quality, substring_dedup, token_alignment, token_counts, toxicity)
from cinestar.session import read_table


def tokenizer(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold_of(doc_id: Column, folds: int) -> Column:
    """Fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13 words and more that an earlier document holds; count and hash what is left."""
    found = substring_dedup.remove_copied_passages(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "factors")


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens per document under the scored pieces of a public vocabulary, to budget training data."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"), tokenizer("piece_bpe_32k.model"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every text with byte-level BPE, decode it again, and hash ids and text."""
    found = bpe.encode_and_decode(read_table(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json"))
    return found.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded_text", 256).alias("decoded_sha256"))


def private_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find personal data and the words that give it away; count it by kind and list its places."""
    found = private_data.find_private_data(read_table(spark, data_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *(F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in private_data.KINDS),
                        F.sha2(listed(of_kind(*private_data.KINDS)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share three quarters of their five-word shingles."""
    return jaccard_join.link_documents(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List benchmark passages in every document, also with some words replaced."""
    found = decontaminate.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", (F.size("leaks") > 0).alias("contaminated"),
                        F.array_sort(F.array_distinct("leaks.item_id")).alias("item_ids"), "leaks")


def _classified(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.select("doc_id", (fold_of(F.col("doc_id"), 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every text; a third of the documents is held out from learning."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    return _classified(quality.score_quality(docs, labels, lambda doc_id: fold_of(doc_id, 3) != 1), 0.5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the toxicity of every text; a third of the documents is held out from learning."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    return _classified(toxicity.score_toxicity(docs, labels, lambda doc_id: fold_of(doc_id, 3) != 1), toxicity.REJECT)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every text under a context tree and under word frequencies; a seventh is held out."""
    found = context_tree.score_texts(read_table(spark, data_dir, "documents"), lambda doc_id: fold_of(doc_id, 7) != 2)
    return found.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                        "base_score", "score", "bits_per_byte")


def edit_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every text and an edited copy, and compare it with that copy and the next text."""
    found = order_minhash.fingerprint_with_edits(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"), "fingerprint",
                        "edited_fingerprint", "near_edited", "near_next")


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the tokens of two public vocabularies in every text, and weigh each match by how often it occurs."""
    return token_alignment.align_tokenizers(read_table(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.tiktoken"),
                                            tokenizer("piece_bpe_32k.model"))


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prefix trie of all conversations, branched from common starts, with what sharing prefixes saves."""
    return conversation_trie.build_trie(*conversation_trie.branch_conversations(read_table(spark, data_dir, "conversations")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_blocks.extract_main_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
