"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the input table directory.
All stages except the last preserve their input columns. See each operator's documentation for
how it handles null, empty and very long texts, duplicate rows, empty tables and extra columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.llm.language import filter_by_language, train_language_model
from tallyfold.llm.packing import split_into_pieces, pack_pieces
from tallyfold.llm.secret_scan import redact_secrets
from tallyfold.llm.simhash import drop_near_duplicates
from tallyfold.llm.tables import read_corpus_table
from tallyfold.llm.toxicity import drop_toxic, train_toxicity
from tallyfold.llm.vocabulary import Vocabulary
from tallyfold.operators.partitioning import spread
from tallyfold.sources.folders import join_path, create_temp_folder
from tallyfold.sources.parquet import store


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or are not mostly in one known language.

    The model is trained on the labelled rows of the ``documents`` table in ``sf_dir``.
    """
    model = train_language_model(read_corpus_table(spark, sf_dir, "documents"))
    return filter_by_language(spread(docs, "doc_id"), model)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or more, or none if there are no labels.

    The model is trained on the ``documents`` and ``labels`` tables in ``sf_dir``.
    """
    training_tables = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, train_toxicity(*training_tables))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by SimHash, keeping the lowest ``doc_id`` in each cluster.

    Hashes match within a Hamming distance of two. Rows with a null ``doc_id`` are dropped.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars``. No documents are dropped."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its tokens and offset in a 2048-token sequence.

    A null or empty text produces only an end token. Use ``packing.assemble_sequences`` to combine
    the result into one row per sequence.
    """
    packed_df = pack_pieces(
        split_into_pieces(docs.select("doc_id", "text"), Vocabulary.load())
    )
    checksum = F.crc32("tokens").alias("ids_crc32")
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        checksum,
        "sequence_id",
        "offset",
        "tokens",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scan", remove_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces.

    Each stage's output is written as Parquet under the stage name in ``output_dir`` (by default
    in the shared working directory) and read back as the next stage's input.
    """
    base_dir = output_dir or create_temp_folder(spark)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), join_path(base_dir, name))
    return docs
