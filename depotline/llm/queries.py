"""The corpus operators applied to the tables of a data folder, one function per job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.llm import centroids, credentials, exact_duplicates, language_model, near_duplicates, packing, quality, source_mix
from depotline.llm import token_alignment, toxicity, vector_search
from depotline.llm import page_text as page_texts
from depotline.llm import token_counts as token_counter


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix of all sources takes from each document."""
    return source_mix.mix_report(_documents(spark, data_dir))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality.score_quality(_documents(spark, data_dir))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal texts, and the document of each that stays."""
    return exact_duplicates.mark_duplicates(_documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every tokenised document lies in the training sequences."""
    pieces = packing.pack_documents(_documents(spark, data_dir), _tokenizer("word_bpe_49k.json"), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return page_texts.main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    return token_counter.count_tokens(_documents(spark, data_dir), _tokenizer("piece_bpe_32k.model"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the base kinds, a digest of their spans, and all spans."""
    found = credentials.find_secrets(_documents(spark, data_dir))
    base = [rule.kind for rule in credentials.BASE_RULES]
    of_kind = lambda *kinds: F.filter("spans", lambda span: span["kind"].isin(*kinds))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.select(
        "doc_id",
        *[F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in base],
        F.sha2(joined(of_kind(*base)), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is toxic; a quarter of the documents is held out from learning."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    documents = _documents(spark, data_dir)
    model = toxicity.learn_toxicity(documents, labels.where(fold != 2))
    scores = toxicity.score_toxicity(documents, model)
    return scores.select("doc_id", (fold == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents that share most of their text."""
    return near_duplicates.mark_near_duplicates(_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document; a fifth of the documents is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scores = language_model.score_texts(_documents(spark, data_dir), ~held_out, _tokenizer("piece_bpe_32k.model"))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding vector, with the distances to its centroid."""
    clustered = centroids.cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return clustered.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", centroids.centroid_digest("centroid").alias("centroid_sha256"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers meet in every document, and how usual these pairs are in all documents."""
    paths = _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model")
    aligned = token_alignment.align_tokens(_documents(spark, data_dir), *paths)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    columns = ("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), digest, "links")
    return token_alignment.rate_links(aligned.select(*columns), *paths)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors most similar to every twentieth embedding vector, found among all."""
    return vector_search.top_scores(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
