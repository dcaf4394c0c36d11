"""Corpus jobs. Each applies one operator, with its production settings, to a full input table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    lit,
    transform,
)

from curbcast.llm.boilerplate import drop_boilerplate_lines
from curbcast.llm.decontamination import find_leaks
from curbcast.llm.frames import text_or_empty
from curbcast.llm.language import LanguageModel
from curbcast.llm.main_text import extract_main_text
from curbcast.llm.markup import host_of, visible_text
from curbcast.llm.mixing import mix_sources, tempered_weights
from curbcast.llm.quality import QualityModel, filter_trusted_documents
from curbcast.llm.sharding import NUM_SHARDS, SlotMap, record_size, with_shard_positions
from curbcast.llm.simhash import find_near_duplicate_groups
from curbcast.llm.tables import read_table
from curbcast.llm.toxicity import ToxicityTagger
from curbcast.llm.weak_labels import derive_spans_from_labels
from curbcast.session import materialize, new_scratch_path

NUM_FOLDS = 5


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample and shuffle the documents so that each source's share is proportional to the square root of its size."""
    return mix_sources(read_table(spark, data_dir, "documents"), tempered_weights())


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's visible text, dropping lines that appear on more than 10% of its host's pages."""
    pages = read_table(spark, data_dir, "pages")
    host = host_of(pages.url).alias("host")
    text = visible_text(pages.html).alias("text")
    return drop_boilerplate_lines(pages.select("page_id", "url", host, text))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and locate the toxic spans. Holdout labels are excluded from training."""
    documents = read_table(spark, data_dir, "documents")
    examples = derive_spans_from_labels(
        documents, read_table(spark, data_dir, "labels").filter(~_is_holdout())
    )
    tagged = ToxicityTagger.fit(examples).tag(documents)
    return tagged.select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        "predicted",
        "toxic_share",
        "spans",
    )


def shard_assignment(
    spark: SparkSession, data_dir: str, map_dir: str | None = None
) -> DataFrame:
    """Assign the documents to 24 size-balanced shards and save the slot map. `slot` is the position within the shard.

    If `map_dir` already contains a map, it is rebalanced. Shards are balanced by bytes rather than derived from
    the key, so `grown_shard` cannot be computed from the key alone and is null.
    """
    documents = read_table(spark, data_dir, "documents")
    assigned = SlotMap.update(
        map_dir or new_scratch_path(spark), documents, NUM_SHARDS
    ).assign(documents)
    size = record_size().alias("size")
    checksum = crc32(text_or_empty("text")).alias("text_crc32")
    manifest = materialize(
        assigned.select("doc_id", size, checksum, "shard", "virtual_slot")
    )
    return with_shard_positions(manifest, ["doc_id", "text_crc32"]).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum ID in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, and list the matched items and their locations."""
    with_leaks = find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return with_leaks.select(
        "doc_id", (F.size("leaks") > 0).alias("contaminated"), "leaks"
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and a keep/drop decision per document, using those labelled good as the trusted set."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    trusted = filter_trusted_documents(documents, read_table(spark, data_dir, "labels"))
    scored = QualityModel.fit(documents, trusted).judge(documents)
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "log_ratio")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language. Holdout documents are excluded from training."""
    documents = read_table(spark, data_dir, "documents")
    predictions = LanguageModel.fit(documents.filter(~_is_holdout())).identify(
        documents
    )
    return predictions.select(
        "doc_id", _is_holdout().alias("held_out"), "lang_pred", "score"
    )


def _is_holdout() -> Column:
    return crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0


def _filter_secrets_by_kind(*kinds: str) -> Column:
    return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))


def _format_secrets(secrets: Column) -> Column:
    return array_join(
        transform(
            secrets,
            lambda secret: concat_ws(":", secret.kind, secret.start, secret.end),
        ),
        ",",
    )
