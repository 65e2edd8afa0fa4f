"""Queries that run the text operators with production settings, given a session and a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchtally.llm.chat import format_conversations
from branchtally.llm.corpus import text_or_empty, split_words
from branchtally.llm.exact_dedup import exact_duplicates
from branchtally.llm.licenses import scan_licenses
from branchtally.llm.line_dedup import find_duplicate_lines
from branchtally.llm.mixing import Mix, cyclic_weights, mix_counts
from branchtally.llm.near_dedup import near_duplicates
from branchtally.llm.packing import pack_chunks, tokenize_into_chunks
from branchtally.llm.quality import assess_quality
from branchtally.llm.substring_dedup import repeated_spans
from branchtally.llm.toxicity import score_toxicity, train_toxicity

STANDARD_MIX = Mix(cyclic_weights([3, 1, 2]), volume=1.5, max_rate=2)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which can be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text statistics, filter result and probability of being good."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return assess_quality(read_table(spark, data_dir)).select(
        "doc_id", *count_cols, "base_failed", "kept", "p_good"
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the retained representative."""
    return near_duplicates(read_table(spark, data_dir))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines duplicated from earlier documents and count the deleted lines per document."""
    cleaned = find_duplicate_lines(read_table(spark, data_dir))
    return cleaned.select(
        "doc_id", F.size("deleted_lines").cast("long").alias("n_deleted_lines"), "text"
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 1,024-token sequences and return each chunk's position and token id checksum."""
    chunks = tokenize_into_chunks(read_table(spark, data_dir))
    return pack_chunks(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out 20% of the documents from training.

    The toxic labels in the training split are the positive examples, and their proportion is the class prior.
    """
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False)
    )
    documents = read_table(spark, data_dir).select(
        "doc_id", held_out.alias("held_out"), "text"
    )
    labels = read_table(spark, data_dir, "labels").filter(
        F.col("doc_id").isNotNull() & ~held_out
    )
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    model = train_toxicity(
        documents.filter("NOT held_out"), labels.filter("toxic = 1"), prior
    )
    return (
        score_toxicity(documents, model)
        .drop("text")
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back and return digests for validating the round trip."""
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    forest = format_conversations(turns)
    digests = forest.read_back().select(
        "path_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    return forest.per_conversation(digests)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in previously seen 20-word windows and hash the remaining words."""
    cleaned = repeated_spans(read_table(spark, data_dir)).withColumn(
        "kept", split_words(text_or_empty())
    )
    n_removed = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return cleaned.select(
        "doc_id",
        (F.size("kept") + n_removed).alias("n_words"),
        n_removed.alias("n_removed"),
        F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences and matched sentences as comma-separated names, plus the licence category."""
    matches = scan_licenses(read_table(spark, data_dir))
    joined_cols = [
        F.array_join(name, ",").alias(name) for name in ("licenses", "sentences")
    ]
    return matches.select("doc_id", *joined_cols, "category")


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document, with its source's size and target."""
    counts = mix_counts(read_table(spark, data_dir), STANDARD_MIX)
    return counts.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace differences, and its representative."""
    groups = exact_duplicates(read_table(spark, data_dir))
    return groups.withColumn("text_sha256", F.lower(F.hex("witness"))).drop("witness")
