"""From raw documents to packed training sequences: filter, deduplicate, pack.

    spark-submit corpus_pipeline.py TABLES OUTPUT

Each stage reads the previous stage's output from a Parquet checkpoint under ``spark.checkpoint.dir``.
All stages except the last preserve their input columns, including extra ones. Every stage returns empty
output for empty input, processes texts without truncation, and ignores nulls in other columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.llm.frames import saved
from topicflow.llm.language import fit_dictionaries, identify_language
from topicflow.llm.line_dedup import remove_repeated_lines
from topicflow.llm.near_duplicates import drop_near_duplicates
from topicflow.llm.packing import pack
from topicflow.llm.queries import tokenize_documents, train_toxicity_chain
from topicflow.llm.tables import read_corpus_table
from topicflow.llm.toxicity import score_toxicity
from topicflow.session import build_session


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has no confident match to a corpus language.

    A tie between two languages is rejected as ambiguous. Duplicate rows are all kept or all dropped.
    """
    dictionaries = fit_dictionaries(read_corpus_table(spark, sf_dir, "documents"))
    return _restore_passthrough_columns(
        identify_language(_alias_passthrough_columns(docs), dictionaries).filter(
            "accepted"
        ),
        docs,
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain trained on the corpus labels.

    Null text is scored as an empty string, and a document with a probability of exactly 0.5 is kept.
    Duplicate rows are all kept or all dropped.
    """
    return _restore_passthrough_columns(
        score_toxicity(
            _alias_passthrough_columns(docs), train_toxicity_chain(spark, sf_dir)
        ).filter("NOT is_toxic"),
        docs,
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first by ``doc_id`` and line number, and recompute ``n_chars``.

    No rows are dropped: null texts pass through, and emptied texts and duplicate rows are left to the next stage.
    """
    deduped_df = _restore_passthrough_columns(
        remove_repeated_lines(_alias_passthrough_columns(docs)), docs
    )
    return deduped_df.withColumn("n_chars", F.length("text").cast("bigint"))


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each cluster of exact and near duplicates.

    Null and empty texts form one cluster. Duplicate rows collapse to one; rows with a null id are all kept.
    """
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 4096-token sequence.

    A null or empty text yields one single-token chunk. Every row is packed, including duplicates.
    """
    return pack(tokenize_documents(docs))


STAGES = [
    ("language_id", keep_clear_languages),
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_per_class),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Alias all columns except ``doc_id`` and ``text`` by position so operator outputs cannot overwrite them."""
    return docs.toDF(
        *(
            name if name in ("doc_id", "text") else f"column_{i}"
            for i, name in enumerate(docs.columns)
        )
    )


def _restore_passthrough_columns(result_df: DataFrame, docs: DataFrame) -> DataFrame:
    return result_df.select(*_alias_passthrough_columns(docs).columns).toDF(
        *docs.columns
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.tables).write.parquet(
        arguments.output
    )
