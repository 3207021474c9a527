"""Filter, deduplicate, mix and tokenize raw documents into a training corpus.

Each stage is materialized as Parquet in the shared directory and read back by the next, so losing
an executor recomputes at most part of one stage. All stages but the last preserve their input
columns. Columns a stage does not reference never affect it, and empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size, when

from changeflow.llm.bpe import encode_and_decode
from changeflow.llm.documents import apply_preserving_columns
from changeflow.llm.jaccard_join import drop_near_duplicates
from changeflow.llm.jobs import read_table, train_toxicity_model, load_word_bpe
from changeflow.llm.line_dedup import remove_repeated_lines
from changeflow.llm.mixing import mix_sources
from changeflow.llm.toxicity import drop_toxic
from changeflow.llm.words import WORD
from changeflow.session import materialized


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the corpus labels.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and drop documents that are left with no words as a result.

    ``n_chars`` is recomputed for modified texts. Null, empty and blank texts are kept, as are
    duplicate rows.
    """

    def remove_lines(df: DataFrame) -> DataFrame:
        is_unchanged = col("n_removed_lines") == 0
        deduplicated = remove_repeated_lines(df).where(
            is_unchanged | col("text").rlike(WORD)
        )
        return deduplicated.withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(length("text"))
        )

    return apply_preserving_columns(docs, ["doc_id", "text", "n_chars"], remove_lines)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (80% Jaccard on 5-word shingles).

    Null IDs sort last. Texts without words are not clustered, and duplicate rows are kept once.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources by downsampling large ones and upsampling small ones.

    Null counts as a single source, and texts without words are sampled at their source's rate.
    """
    return apply_preserving_columns(docs, ["doc_id", "text", "source"], mix_sources)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count and SHA-256 digest of the decoded text.

    Null and empty texts have no tokens. A document sampled twice produces two rows.
    """
    return encode_and_decode(docs, load_word_bpe()).select(
        "doc_id",
        "source",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", dedup_lines),
    ("jaccard_join", dedup_documents),
    ("source_mixing", mix),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages in order to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialized(stage(spark, docs, sf_dir), name)
    return docs
