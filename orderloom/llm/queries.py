"""Queries that run each operator with production parameters on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import mixing, settings, top_k, warc
from orderloom.llm.bpe import WordBpe, encode_and_decode
from orderloom.llm.embedding_dedup import find_near_duplicate_vectors
from orderloom.llm.main_text import extract_main_text
from orderloom.llm.pii import TERM, sanitize
from orderloom.llm.pii_patterns import IDENTIFIER_PATTERNS, UNDELIMITED_NUMBER
from orderloom.llm.quality import fit_quality_model, score_quality
from orderloom.llm.settings import read_table, tokenizer_path
from orderloom.llm.simhash import SimHashSettings, find_near_duplicate_groups
from orderloom.llm.token_counts import count_tokens
from orderloom.operators.frames import materialize
from orderloom.tables.folder import Folder


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind, their span digest, and all PII spans."""

    def format_spans(kind: str) -> Column:
        spans = F.filter("spans", lambda span: span["kind"] == kind)
        return F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )

    identifiers = [format_spans(kind) for kind in IDENTIFIER_PATTERNS]
    return sanitize(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            F.size(format_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_PATTERNS
        ),
        F.sha2(F.concat_ws(",", *identifiers), 256).alias("base_sha256"),
        F.concat_ws(
            ",", *identifiers, format_spans(UNDELIMITED_NUMBER), format_spans(TERM)
        ).alias("spans"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token IDs and decoded text."""
    tokenizer = WordBpe(tokenizer_path(settings.WORD_TOKENIZER))
    return encode_and_decode(
        read_table(spark, data_dir, "documents"), tokenizer
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(docs, settings.read_training_labels(spark, data_dir))
    return score_quality(docs, model).select(
        "doc_id",
        settings.is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= settings.MIN_QUALITY).cast("int").alias("predicted"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and SentencePiece tokens per document, flagging those over the context length."""
    docs = read_table(spark, data_dir, "documents")
    return count_tokens(docs, tokenizer_path(settings.PIECE_TOKENIZER)).select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > settings.CONTEXT_TOKENS).alias("over_limit"),
    )


def archive_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated WARCs and read back each page's record type, payload size and digest."""
    path = (Folder.scratch(spark) / "archives").path
    warc.write_archives(
        read_table(spark, data_dir, "pages"), path, min_revisit_bytes=100
    )
    record_stats = warc.read_records(spark, path).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "digest",
    )
    resolved = warc.resolve_revisits(
        materialize(record_stats), ["payload_bytes", "payload_digest"]
    )
    return resolved.drop("digest")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbors of every 20th embedding by quantized inner product."""
    index = top_k.build_index(
        top_k.quantize(read_table(spark, data_dir, "embeddings"), scale=64)
    )
    return top_k.search(index, index.entries.filter(F.col("vec_id") % 20 == 0), k=20)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, source size and target, and words sampled into the mix."""
    doc_stats = mixing.measure_documents(read_table(spark, data_dir, "documents"))
    weights = mixing.cyclic_weights(settings.SOURCE_WEIGHTS)
    plan = mixing.plan_mixes(
        doc_stats, weights, shares=[1.0], max_epochs=settings.MAX_EPOCHS
    )
    doc_copies = mixing.assign_copies(doc_stats, plan)
    return doc_copies.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's matches at cosine similarity >= 0.9, duplicate group and keep flag."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's extracted main text and its character count."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimHashSettings()
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )
