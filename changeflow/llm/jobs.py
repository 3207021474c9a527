"""Predefined jobs that each apply one operator to a whole table with its default settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from changeflow.llm.bpe import WordBpe, decode_documents, encode_documents
from changeflow.llm.chat import (
    ByteLevelChatEncoder,
    conversation_digests,
    format_conversations,
)
from changeflow.llm.embedding_dedup import find_near_duplicate_vectors
from changeflow.llm.jaccard_join import similar_groups
from changeflow.llm.line_dedup import remove_repeated_lines
from changeflow.llm.mixing import mix_sources
from changeflow.llm.neighbours import nearest_neighbours
from changeflow.llm.pii.detection import detect_pii
from changeflow.llm.pii.patterns import PATTERN_KINDS
from changeflow.llm.substring_dedup import remove_repeated_passages
from changeflow.llm.subword_model import SubwordClassifier
from changeflow.llm.tokenizer_files import read_tokenizer
from changeflow.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity
from changeflow.llm.words import WHITESPACE_PATTERN


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet corpus table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are within an edit distance of two of an earlier line in the corpus."""
    deduplicated = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "n_lines", "n_removed_lines", "text")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents, returning counts and a text digest."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), WHITESPACE_PATTERN, " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents so that sources get nearly equal shares of a corpus-sized token budget."""
    sampled = mix_sources(read_table(spark, data_dir, "documents"))
    return sampled.select(
        "doc_id", "source", "n_tokens", "source_weight", "epoch", "position"
    )


def run_neighbour_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(col("vec_id") % 100 == 0))


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings within each label at a cosine similarity threshold of 0.98."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard similarity threshold of 0.8."""
    return similar_groups(read_table(spark, data_dir, "documents"))


def run_chat_round_trip(
    turns: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Format and mask conversations, and return digests of the content recovered from them."""
    encoder = ByteLevelChatEncoder(
        read_tokenizer("byte_bpe_50k.json", tokenizer_dir),
        read_tokenizer("byte_bpe_50k.tiktoken", tokenizer_dir),
    )
    return conversation_digests(format_conversations(turns, encoder), encoder.template)


def run_pii_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern matches."""

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def count_matches(kind: str) -> Column:
        return size(F.filter(matches, lambda span: span["kind"] == kind)).cast("long")

    matches = F.filter("spans", lambda span: span["by_pattern"])
    return detect_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        sha2(format_spans(matches), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set used to evaluate the toxicity model."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_toxicity_model(spark: SparkSession, data_dir: str) -> SubwordClassifier:
    """Train the toxicity classifier on the corpus labels, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def run_toxicity_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def load_word_bpe(tokenizer_dir: str | None = None) -> WordBpe:
    """Load the BPE tokenizer used to encode documents."""
    return WordBpe(read_tokenizer("word_bpe_49k.json", tokenizer_dir))


def run_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    tokenizer = load_word_bpe(tokenizer_dir)
    encoded = encode_documents(read_table(spark, data_dir, "documents"), tokenizer)
    return decode_documents(encoded, tokenizer).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
