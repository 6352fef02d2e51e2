"""Five-stage pipeline that converts raw documents into a tokenized training mix.

Each stage consumes the output of the previous one. All stages except the last preserve the input
schema and pass extra columns through unchanged. Every stage returns empty output for empty input.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import settings
from orderloom.llm.bpe import WordBpe, encode_documents
from orderloom.llm.mixing import mix_sources, cyclic_weights
from orderloom.llm.pii import sanitize
from orderloom.llm.quality import fit_quality_model, score_quality
from orderloom.llm.rows import pack, unpack
from orderloom.llm.simhash import SimHashSettings, drop_near_duplicates
from orderloom.session import build_session
from orderloom.tables.folder import Folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on `labels` and drop documents that score below the threshold.

    Null text is scored as an empty string. If there are no negative labels, nothing is dropped.
    """
    model = fit_quality_model(docs, settings.read_training_labels(spark, sf_dir))
    scored = score_quality(pack(docs, text=F.col("text")), model)
    return unpack(scored.filter(F.col("score") >= settings.MIN_QUALITY))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicate documents, keeping the smallest id in each group.

    Identical rows count as duplicates. All texts that are null or have no words form one group.
    """
    return drop_near_duplicates(docs, SimHashSettings())


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII and the terms that disclose it, and recompute `n_chars` for redacted rows.

    No rows are dropped. Rows with null text or nothing to redact are returned unchanged.
    """
    sanitized = sanitize(pack(docs, doc_id=F.col("doc_id"), text=F.col("text")))
    n_chars = F.when(F.size("spans") > 0, F.length("sanitized")).otherwise(
        F.col("row.n_chars")
    )
    redacted_row = (
        F.col("row").withField("text", F.col("sanitized")).withField("n_chars", n_chars)
    )
    return unpack(sanitized.select(redacted_row.alias("row")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample rows so each source, including null, has its target share of words."""
    weights = cyclic_weights(settings.SOURCE_WEIGHTS)
    return mix_sources(docs, weights, share=1.0, max_epochs=settings.MAX_EPOCHS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `source`, `token_ids` and `n_tokens` per row. Null text yields no tokens."""
    encoded = encode_documents(
        docs, WordBpe(settings.tokenizer_path(settings.WORD_TOKENIZER))
    )
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", "source", "token_ids", n_tokens)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", drop_copies),
    ("pii", remove_personal_data),
    ("mixing", mix_to_weights),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each stage's output to the shared scratch folder."""
    docs = settings.read_table(spark, sf_dir, "documents")
    scratch_dir = Folder.scratch(spark)
    for name, stage in STAGES:
        path = (scratch_dir / name).path
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the tokenized mix, as Parquet")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
