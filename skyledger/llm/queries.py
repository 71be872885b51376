"""Queries that apply the text operators to a folder of `documents`, `labels` and `pages` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import bpe, jaccard, language, packing, quality, toxicity, urls
from skyledger.llm.tokens import resolve_tokenizer_path
from skyledger.sources.exports import Exports

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"

LISTED_URL_RULES = (
    urls.ListedRule(urls.BLOCK, "net", "/"),
    urls.ListedRule(urls.ALLOW, "example.net", "/en/"),
    urls.ListedRule(urls.BLOCK, "example.com", "/de/"),
    urls.ListedRule(urls.ALLOW, "org", "/fr/"),
)

# A page's URL path ends with its document id.
URL_DOC_ID_PATTERN = r"^[^?#]*/([0-9]+)(?:/|\.html)?(?:[?#]|$)"


def read(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    return Exports(spark, folder).read_as_found(table)


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the sequence and offset of each document piece, with a checksum in place of its ids."""
    pieces = packing.tokenize_and_split(
        docs, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in training sequences of 2,048 tokens."""
    return build_packing_plan(read(spark, folder), tokenizer_dir)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify page URLs using listed rules and rules mined from toxic or low-quality pages."""
    pages = read(spark, folder, "pages").select("page_id", "url")
    doc_id = F.regexp_extract("url", URL_DOC_ID_PATTERN, 1).try_cast("bigint")
    labelled = pages.withColumn("doc_id", doc_id).join(
        _read_unwanted_labels(spark, folder), "doc_id"
    )
    classified = urls.classify_urls(pages, LISTED_URL_RULES, urls.mine_rules(labelled))
    return classified.select("page_id", "host", "path", "rule", "verdict", "mined_rule")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding a fifth of the documents out of training."""
    docs = read(spark, folder)
    held_out = _is_in_fold(0, of=5)
    model = language.fit_language_model(docs.where(~held_out))
    texts = docs.select("doc_id", held_out.alias("held_out"), "text")
    return language.identify_languages(texts, model).drop("text")


def token_digests(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read(spark, folder).select("doc_id", "text")
    codec = bpe.build_codec(docs, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    return bpe.decode(bpe.encode(docs, codec).drop("text"), codec).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents linked by 90% Jaccard similarity of three-word shingles."""
    return jaccard.find_similarity_groups(
        read(spark, folder), shingle_words=3, percent=90
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding a third of the documents' labels out of training."""
    docs = read(spark, folder)
    held_out = _is_in_fold(1, of=3)
    model = toxicity.fit_toxicity_model(
        docs, read(spark, folder, "labels").where(~held_out)
    )
    return toxicity.score_toxicity(docs.select("doc_id", "text", "lang"), model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        F.col("threshold").alias("language_threshold"),
        "rejected",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word counts, quality score, and whether it passes the quality filter."""
    docs = read(spark, folder).select("doc_id", "text")
    model = quality.fit_quality_model(docs, read(spark, folder, "labels"))
    scored = quality.score_quality(docs, model)
    return scored.select(*scored.drop("text", "score").columns, "score")


def _is_in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _read_unwanted_labels(spark: SparkSession, folder: str) -> DataFrame:
    is_unwanted = F.max((F.col("quality") == 0) | (F.col("toxic") == 1)).alias(
        "unwanted"
    )
    return read(spark, folder, "labels").groupBy("doc_id").agg(is_unwanted)
