"""Corpus jobs, each of which applies one operator to a full table in a data directory.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic), ``embeddings``
(vec_id, embedding) and ``conversations`` (conv_id, turn, role, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyfold.llm import bpe, packing, secret_scan, simhash, spotsigs, toxicity
from tallyfold.llm.chat import format_chats
from tallyfold.llm.chat_layouts import normalize_turns
from tallyfold.llm.language import identify_language, train_language_model
from tallyfold.llm.neighbours import IndexSettings, PermutationIndex
from tallyfold.llm.sharding import ShardTree, assign_shards
from tallyfold.llm.spotsigs_matching import cluster_by_spotsigs
from tallyfold.llm.tables import read_corpus_table, read_documents
from tallyfold.llm.vocabulary import Vocabulary

# Per-document storage overhead in a shard: an 8-byte id and an 8-byte length.
RECORD_HEADER_BYTES = 16


def _holdout_fold(num_folds: int) -> Column:
    """Return a document's holdout fold, which any tool can reproduce from the CRC32 of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def token_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and id and text digests."""
    vocabulary = Vocabulary.load(tokenizer_file)
    encoded = bpe.encode(read_documents(spark, data_dir, "text"), vocabulary)
    token_stats = {
        "n_tokens": F.size("ids").cast("bigint"),
        "ids_sha256": F.sha2(
            F.array_join(F.col("ids").cast("array<string>"), ","), 256
        ),
    }
    decoded = bpe.decode(encoded.withColumns(token_stats), vocabulary)
    return decoded.select(
        "doc_id", *token_stats, F.sha2("text", 256).alias("decoded_sha256")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one fifth of the documents from training."""
    documents = read_documents(spark, data_dir, "text", "lang")
    documents = documents.withColumn("held_out", _holdout_fold(5) == 0)
    model = train_language_model(documents.filter("NOT held_out"))
    return identify_language(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_secrets(
    spark: SparkSession,
    data_dir: str,
    *,
    rate: float = secret_scan.FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """List each document's secrets as kind:start:end, and count and hash the pattern matches."""

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_secrets(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    pattern_matches = F.filter(
        "secrets", lambda span: span["kind"] != secret_scan.RANDOM_KIND
    )
    return secret_scan.scan_secrets(
        read_documents(spark, data_dir, "text"), rate
    ).select(
        "doc_id",
        *(
            count_secrets(pattern.kind).alias(f"n_{pattern.kind}")
            for pattern in secret_scan.SECRET_PATTERNS
        ),
        F.sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
        count_secrets(secret_scan.RANDOM_KIND).alias("n_random"),
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    *,
    capacity: int = packing.DEFAULT_SEQUENCE_LENGTH,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Pack all documents into sequences, returning each piece's position and token checksum."""
    documents = read_documents(spark, data_dir, "text")
    pieces = packing.split_into_pieces(
        documents, Vocabulary.load(tokenizer_file), capacity
    )
    pieces = pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")
    return packing.pack_pieces(pieces, capacity).select(
        *pieces.columns, "sequence_id", "offset"
    )


def document_toxicity(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = toxicity.TOXICITY_THRESHOLD,
) -> DataFrame:
    """Score each document's toxicity, holding out one third of the documents from training."""
    held_out = _holdout_fold(3) == 1
    documents = read_documents(spark, data_dir, "text")
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    model = toxicity.train_toxicity(documents, labels)
    scored = toxicity.score_toxicity(documents, model, threshold)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_shards(
    spark: SparkSession, data_dir: str, *, shards: int = 40
) -> DataFrame:
    """Assign documents to shards by id, and report their assignment after adding one shard."""
    tree = ShardTree.even(shards)
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + RECORD_HEADER_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    grown_shard = tree.grown().shard_of("doc_id").alias("grown_shard")
    return assign_shards(documents, tree).select(
        *documents.columns, "shard", "slot", grown_shard
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as one training text, with the byte spans of its loss mask."""
    return format_chats(
        normalize_turns(read_corpus_table(spark, data_dir, "conversations"))
    )


def spot_signature_classes(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = spotsigs.SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Cluster documents by SpotSigs similarity, labelling each cluster with its minimum id."""
    return cluster_by_spotsigs(read_documents(spark, data_dir, "text"), threshold)


def nearest_embeddings(
    spark: SparkSession, data_dir: str, *, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Find the ``k`` nearest neighbours of embeddings whose id is a multiple of ``query_every``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    index = PermutationIndex(embeddings, IndexSettings(k=k))
    return index.search(embeddings.filter(F.col("vec_id") % query_every == 0))


def simhash_components(
    spark: SparkSession,
    data_dir: str,
    *,
    shingle_words: int = simhash.SHINGLE_WORDS,
    max_distance: int = simhash.MAX_DISTANCE,
) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate cluster."""
    documents = read_documents(spark, data_dir, "text")
    clusters = simhash.cluster_by_simhash(documents, shingle_words, max_distance)
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
