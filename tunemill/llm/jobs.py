"""Jobs that run this package's operators, with standard settings, on the tables in a corpus directory.

The directory contains ``documents``, ``labels``, ``embeddings``, ``pages`` and ``benchmark`` as ``<table>.parquet``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.llm import (
    byte_bpe,
    cover_tree,
    merkle,
    mixing,
    quality,
    toxicity,
    url_filter,
)
from tunemill.llm.html_extraction import extract_main_text
from tunemill.llm.jaccard_join import near_duplicate_components
from tunemill.llm.lexical_search import rank_documents
from tunemill.llm.line_dedup import deduplicate_lines_with_counts
from tunemill.llm.one_bit_search import approximate_neighbours
from tunemill.llm.personal_data import detect_pii
from tunemill.scratch import freeing_shuffle_files
from tunemill.sources.tables import table_path

MIX_RECIPE = mixing.MixRecipe(weights=(3, 1, 2), total_share=1.5, max_copies=2)

# Each rule is (verdict, host, path prefix).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

RANK_FILE = "byte_bpe_50k.tiktoken"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(table_path(data_dir, name))


def _in_fold(fold: int, n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def _is_quality_holdout() -> Column:
    return _in_fold(1, 3)


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, is_holdout: Column
) -> DataFrame:
    return (
        read_corpus_table(spark, data_dir, "labels")
        .filter(~is_holdout)
        .select("doc_id", F.col(label_col).alias("label"))
    )


def _select_predictions(
    scored: DataFrame, is_holdout: Column, *extra_cols: str
) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        is_holdout.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *extra_cols,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan each document's word contribution to a mix of 150% of the corpus, cycling source weights 3, 1, 2."""
    return mixing.plan_mix(read_corpus_table(spark, data_dir, "documents"), MIX_RECIPE)


@freeing_shuffle_files()
def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from each document, and count the removed lines."""
    return deduplicate_lines_with_counts(
        read_corpus_table(spark, data_dir, "documents")
    )


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 5 neighbours by inner product for every 50th vector, after quantizing in steps of 1/256."""
    vectors = cover_tree.quantize(read_corpus_table(spark, data_dir, "embeddings"), 256)
    return cover_tree.exact_top_k(vectors.filter("vec_id % 50 = 0"), vectors, 5)


@freeing_shuffle_files()
def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate component, using 5-word shingles and a Jaccard threshold of 0.75."""
    return near_duplicate_components(read_corpus_table(spark, data_dir, "documents"))


def train_quality_network(docs: DataFrame, data_dir: str) -> quality.NetworkWeights:
    """Train the quality classifier on ``docs`` with the labels in ``data_dir``, holding out one third."""
    return quality.fit_quality_model(
        docs,
        _read_training_labels(
            docs.sparkSession, data_dir, "quality", _is_quality_holdout()
        ),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality. Labels of ``held_out`` rows are not trained on."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return _select_predictions(
        quality.score_quality(docs, train_quality_network(docs, data_dir)),
        _is_quality_holdout(),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize PII per document: strict-match counts and digest, all spans as ``kind:start:end``, and span count."""
    detected = detect_pii(read_corpus_table(spark, data_dir, "documents"))
    base_spans = F.filter("spans", lambda span: span["is_base"])

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return detected.select(
        "doc_id",
        *map(count_base_spans, ("email", "ip", "card", "phone")),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size("spans").cast("long").alias("n_spans"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for every 20th vector, using one-bit quantization."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return approximate_neighbours(vectors.filter("vec_id % 20 = 0"), vectors, 20)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability and toxic passages (``start:end``). One fifth is ``held_out``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_holdout = _in_fold(0, 5)
    model = toxicity.fit_toxicity_model(
        docs, _read_training_labels(spark, data_dir, "toxic", is_holdout)
    )
    formatted_passages = F.array_join(
        F.transform(
            "passages", lambda passage: F.concat_ws(":", passage.start, passage.end)
        ),
        ",",
    )
    return _select_predictions(
        toxicity.score_toxicity(docs, model).withColumn("passages", formatted_passages),
        is_holdout,
        "passages",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and matching rule. Pages that match no rule are allowed."""
    verdicts = url_filter.apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"),
        url_filter.create_rule_table(spark, URL_RULES),
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def vocabulary(tokenizer_dir: str | None = None) -> byte_bpe.Vocabulary:
    """Load the byte-level vocabulary from ``tokenizer_dir``, defaulting to the TOKENIZER_DIR environment variable."""
    return byte_bpe.Vocabulary.read(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    tokenized = byte_bpe.round_trip(
        read_corpus_table(spark, data_dir, "documents"), vocabulary(tokenizer_dir)
    )
    return tokenized.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 for each benchmark item, as candidates for test data contamination."""
    return rank_documents(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("benchmark", "documents")
        ),
        10,
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, with its length in code points."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def audit_manifest(released: DataFrame, replica: DataFrame) -> DataFrame:
    """Verify each row of ``replica`` against the Merkle manifest of ``released``, and add a digest of its proof."""
    verification = merkle.verify(replica, merkle.build_manifest(released))
    siblings = F.array_join(
        F.transform("proof", lambda step: F.concat(step["left"], step["right"])), ""
    )
    return verification.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(siblings, 256).alias("proof_sha256"),
        "folded_root",
        "verified",
    )
