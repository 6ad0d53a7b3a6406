"""Queries that run the corpus operators with production settings, given a Spark session and a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.llm import byte_bpe, warc
from topicflow.llm.frames import saved
from topicflow.llm.language import fit_dictionaries, identify_language
from topicflow.llm.licenses import scan_licenses
from topicflow.llm.line_dedup import remove_repeated_lines
from topicflow.llm.near_duplicates import cluster_near_duplicates
from topicflow.llm.neighbours import NeighbourIndex
from topicflow.llm.packing import BestFit, pack, tokenize_and_split
from topicflow.llm.tables import read_corpus_table
from topicflow.llm.token_cache import get_tokenizer_path
from topicflow.llm.toxicity import ClassifierChain, fit_chain, score_toxicity
from topicflow.session import new_scratch_path

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document, with the supporting sentences."""
    return scan_licenses(_texts(spark, data_dir)).drop("text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, training on 75% of documents and marking the rest ``held_out`` for testing."""
    held_out_sql = "crc32(CAST(doc_id AS STRING)) % 4 <=> 2 AS held_out"
    docs = read_corpus_table(spark, data_dir, "documents").selectExpr(
        "doc_id", held_out_sql, "text", "lang"
    )
    dictionaries = fit_dictionaries(docs.filter("NOT held_out"))
    return identify_language(docs.drop("lang"), dictionaries).drop("text")


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(_texts(spark, data_dir))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read back each page's payload size, digest and record metadata."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    records = warc.read_archives(spark, archive_dir).filter("gap_reason IS NULL")
    payload_cols = {
        "payload_bytes": F.length("payload").cast("bigint"),
        "payload_digest": F.sha1("payload"),
    }
    manifest = saved(
        records.withColumns(payload_cols).drop("payload", "fields"), "archive-listing"
    )
    return warc.resolve_revisits(manifest, list(payload_cols)).select(
        "page_id", *payload_cols, "record_type", "refers_to"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset of each document piece, with a checksum of its token ids."""
    return pack(tokenize_documents(_texts(spark, data_dir)).drop("ids"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return NeighbourIndex.build(embeddings).search(
        embeddings.filter("vec_id % 50 = 0"), k=5
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate earlier ones, returning each document's text and the removed line numbers."""
    return remove_repeated_lines(_texts(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's junk and toxicity probabilities and its ``is_toxic`` flag."""
    return score_toxicity(
        _texts(spark, data_dir), train_toxicity_chain(spark, data_dir)
    ).drop("text")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    vocabulary = byte_bpe.Vocabulary.load(get_tokenizer_path(BYTE_RANKS))
    return byte_bpe.round_trip(_texts(spark, data_dir), vocabulary).selectExpr(
        "doc_id",
        "CAST(size(ids) AS BIGINT) AS n_tokens",
        "sha2(array_join(CAST(ids AS ARRAY<STRING>), ','), 256) AS ids_sha256",
        "sha2(decoded_bytes, 256) AS decoded_sha256",
    )


def train_toxicity_chain(spark: SparkSession, data_dir: str) -> ClassifierChain:
    """Train a classifier chain on the stored labels to predict ``junk`` first, then ``toxic``."""
    labels = read_corpus_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "1 - quality AS junk", "toxic"
    )
    return fit_chain(_texts(spark, data_dir), labels, ["junk", "toxic"])


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise documents into pieces that fit a training sequence, and add a checksum of each piece's token ids."""
    path = get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return tokenize_and_split(
        docs, path, END_OF_DOCUMENT, BestFit().longest_piece
    ).withColumn("ids_crc32", F.crc32("ids"))


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
