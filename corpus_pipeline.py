"""Build a tokenized training mix from raw documents: ``python corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER``.

Every stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last preserve
their input columns, including extra ones, and every stage accepts an empty DataFrame. No stage truncates or skips
a very long text: it is scored, compared, counted and tokenized in full, and must fit in a single task's memory.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.llm import byte_bpe, jobs
from tunemill.llm.jaccard_join import drop_near_duplicates
from tunemill.llm.line_dedup import deduplicate_lines
from tunemill.llm.mixing import mix_sources
from tunemill.llm.quality import keep_good
from tunemill.scratch import Workspace, free_shuffle_files, freeing_shuffle_files
from tunemill.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the classifier rejects. Null text is scored as empty, and identical texts get the same label."""
    return keep_good(docs, jobs.train_quality_network(docs, sf_dir))


@freeing_shuffle_files()
def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence.

    Documents that lose all their lines are dropped; null and blank texts are kept. If ``n_chars`` is present,
    it is updated to the length of the remaining text; rows with null text keep their original value.
    """
    deduped_df = deduplicate_lines(docs, drop_emptied=True)
    if "n_chars" not in docs.columns:
        return deduped_df
    text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return deduped_df.withColumn("n_chars", F.coalesce(text_length, "n_chars"))


@freeing_shuffle_files()
def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id (nulls last) in each near-duplicate group, and one copy of exact duplicate rows."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target. Documents with no words are dropped."""
    return mix_sources(docs, jobs.MIX_RECIPE)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``source``, ``token_ids`` and ``n_tokens``; null text yields no tokens.

    ``decodes_back`` indicates whether the token ids decode to the original text.
    """
    return byte_bpe.round_trip(
        docs.select("doc_id", "source", "text"), jobs.vocabulary()
    ).select(
        "doc_id",
        "source",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias(
            "decodes_back"
        ),
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("source_mixing", mix),
    ("byte_bpe", tokenize),
]


@freeing_shuffle_files()
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    with Workspace(spark) as workspace:
        docs = jobs.read_corpus_table(spark, sf_dir, "documents")
        for _, stage in STAGES:
            stage_df = workspace.table(stage(spark, docs, sf_dir))
            workspace.release(docs)
            free_shuffle_files(spark)
            docs = stage_df
        return workspace.keep(docs)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a tokenized training mix."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the tokenized mix")
    arguments = parser.parse_args()
    with build_session("tunemill corpus pipeline") as session:
        run(session, arguments.corpus).write.parquet(arguments.output)
