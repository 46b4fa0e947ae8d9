"""Jobs that run this package's operators on the full datasets in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    pmod,
    regexp_replace,
    sha2,
    size,
    trim,
    xxhash64,
)

from spokehouse.llm.bpe import BpeColumns
from spokehouse.llm.corpus import DOCUMENTS, PAGES, null_to_empty
from spokehouse.llm.exact_dedup import find_exact_duplicates
from spokehouse.llm.jaccard import find_near_duplicates
from spokehouse.llm.packing import pack_by_retrieval
from spokehouse.llm.quality import classify_quality
from spokehouse.llm.sharding import compute_even_capacities, reshard, write_shards
from spokehouse.llm.substrings import find_repeated_passages
from spokehouse.llm.tokenizing import resolve_tokenizer_path
from spokehouse.llm.warc import write_archive
from spokehouse.llm.words import WHITESPACE_PATTERN
from spokehouse.operators.tuning import repartition_small_input
from spokehouse.sources.workspace import generate_temp_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a weakly supervised quality classifier, and flag the ones to keep."""
    return classify_quality(repartition_small_input(DOCUMENTS.read(spark, data_dir)))


def group_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, keeping the latest (largest id) in each group."""
    return find_exact_duplicates(DOCUMENTS.read(spark, data_dir), keep="largest")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, at a Jaccard threshold of 0.75 on five-word shingles."""
    return find_near_duplicates(DOCUMENTS.read(spark, data_dir), count_links=True)


def measure_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document, and summarise what remains."""
    normalised_text = trim(regexp_replace("kept_text", f"{WHITESPACE_PATTERN}+", " "))
    return find_repeated_passages(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def pack_documents(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents with their lexical neighbours into 1024-token sequences, returning one row per piece."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = pack_by_retrieval(DOCUMENTS.read(spark, data_dir), tokenizer_path)
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def tokenize_documents(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning its token count and hashes of the ids and decoded text."""
    bpe = BpeColumns(spark, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir))
    tokenized = repartition_small_input(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id", bpe.round_trip("text").alias("coded")
    )
    return tokenized.select("doc_id", "coded.*").select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def balance_shards(
    spark: SparkSession,
    data_dir: str,
    *,
    source_shards: int = 16,
    shards: int = 24,
    output_dir: str | None = None,
) -> DataFrame:
    """Shard documents by source, rebalance them by size over more shards, and return each one's shard and slot."""
    base_dir = output_dir or generate_temp_path(spark, "shards")
    by_source = write_shards(
        DOCUMENTS.read(spark, data_dir),
        pmod(xxhash64("source"), source_shards),
        f"{base_dir}/by_source",
    )
    balanced = reshard(
        by_source, compute_even_capacities(by_source, shards), f"{base_dir}/balanced"
    )
    checksum = crc32(null_to_empty("document.text")).alias("text_crc32")
    return balanced.read("document.doc_id", checksum).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "INT(NULL) AS grown_shard",
    )


def archive_pages(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write pages to indexed WARC files with deduplicated payloads, and read back each record's metadata."""
    archive = write_archive(
        PAGES.read(spark, data_dir), output_dir or generate_temp_path(spark, "archive")
    )
    return archive.read().select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
