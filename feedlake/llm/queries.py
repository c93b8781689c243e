"""Queries that run corpus operators on a data directory's ``documents`` table and report sizes and digests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lit, octet_length, sha2

from feedlake.llm import (
    exact_dedup,
    jaccard_join,
    language_id,
    language_model,
    packing,
    sentence_pieces,
    sharding,
    token_counts,
    token_files,
)
from feedlake.llm.corpus import (
    select_id_and_text,
    is_held_out,
    lower_ascii,
    read_documents,
    text_or_empty,
    resolve_tokenizer_path,
)
from feedlake.session import materialize, new_scratch_path

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCE_PIECE_MODEL_FILE = "piece_bpe_32k.model"


def hilbert_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 16
) -> DataFrame:
    """Assign each document a shard and slot, balancing row counts and clustering by language, source and size."""
    text = text_or_empty()
    size = (octet_length(text).cast("long") + 1).alias("size")
    checksum = crc32(text).alias("text_crc32")
    metadata_df = materialize(
        read_documents(spark, data_dir).select(
            "doc_id", "lang", "source", size, checksum
        )
    )
    sharded_df = sharding.assign_shards(
        metadata_df, ["lang", "source", "size"], num_shards, ["text_crc32", "doc_id"]
    )
    balance_mode = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        balance_mode,
        "shard",
        "slot",
        grown_shard,
        "curve_index",
    )


def pfor_token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as compressed token files, read them back, and report each document's offset and checksum."""
    path = output_dir or new_scratch_path(spark)
    tokenizer_path = resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir)
    token_files.write_token_files(
        read_documents(spark, data_dir), path, tokenizer_path, end_id=2
    )
    stored_df = (
        token_files.read_token_files(spark, path)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )
    return token_files.with_corpus_offset(stored_df, path).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def log_bilinear_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under neural and count-based models trained on a 90% split."""
    docs_df = read_documents(spark, data_dir)
    held_out = is_held_out(10)
    model = language_model.train_language_model(docs_df.filter(~held_out))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    scored_df = language_model.score_documents(docs_df, model).withColumn(
        "held_out", held_out
    )
    return scored_df.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def sentence_piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with SentencePiece, and report digests of the token ids and decoded text."""
    model_path = resolve_tokenizer_path(SENTENCE_PIECE_MODEL_FILE, tokenizer_dir)
    encoded_df = sentence_pieces.encode_pieces(
        read_documents(spark, data_dir), model_path, decode=True
    )
    return encoded_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


def harmonic_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and report each chunk's position and token id checksum."""
    return build_packing_report(read_documents(spark, data_dir), tokenizer_dir).drop(
        "ids"
    )


def build_packing_report(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    chunks_df = packing.pack_documents(
        docs_df, resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir), end_id=0
    )
    placement_cols = "doc_tokens", "sequence_id", "offset", "size_class"
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        *placement_cols,
        "ids"
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smallest id in each document's connected component (Jaccard >= 0.75 on five-word shingles)."""
    return jaccard_join.find_near_duplicate_groups(read_documents(spark, data_dir))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a neural classifier, holding out 20% of the documents from training."""
    docs_df = read_documents(spark, data_dir)
    held_out = is_held_out(5)
    classifier = language_id.train_language_classifier(docs_df.filter(~held_out))
    predictions_df = language_id.identify_languages(
        select_id_and_text(docs_df), classifier
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 4096,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count bytes and SentencePiece tokens per document, and flag those exceeding the context length ``limit``."""
    counts_df = token_counts.count_tokens(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(SENTENCE_PIECE_MODEL_FILE, tokenizer_dir),
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark exact duplicate texts, ignoring ASCII case. The largest id in each group is marked as kept."""
    docs_df = select_id_and_text(read_documents(spark, data_dir))
    docs_df = docs_df.withColumn("text_sha256", sha2(lower_ascii(col("text")), 256))
    marked_df = exact_dedup.mark_duplicates(docs_df, keep="largest", ignore_case=True)
    return marked_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
