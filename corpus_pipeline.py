"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the source table directory. All stages except
the last preserve their input columns. See each stage's operator for how it handles edge cases.

    spark-submit corpus_pipeline.py <directory containing documents.parquet> <new output directory>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchtally.llm.corpus import WORD
from branchtally.llm.line_dedup import drop_duplicate_lines
from branchtally.llm.mixing import mix_sources
from branchtally.llm.near_dedup import drop_near_duplicates
from branchtally.llm.packing import (
    assemble_sequences,
    pack_chunks,
    tokenize_into_chunks,
)
from branchtally.llm.quality import drop_low_quality
from branchtally.llm.queries import STANDARD_MIX, read_table
from branchtally.session import start_session
from branchtally.sources.scratch import get_results_scratch, temporary_results


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents predicted to be high quality from the rule votes. Drop null, empty and very short texts."""
    return drop_low_quality(docs)


def delete_copied_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line blocks duplicated from earlier documents, drop rows with no words left and update ``n_chars``."""
    cleaned_df = drop_duplicate_lines(docs).filter(F.col("text").rlike(WORD))
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the earliest document in each cluster of exact and near duplicates. Identical rows are deduplicated too."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to approximate its target size. Repeated documents keep their ``doc_id``."""
    return mix_sources(docs, STANDARD_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack ``docs``, returning one row per chunk with its token IDs, checksum and sequence position."""
    return pack_chunks(
        tokenize_into_chunks(docs).withColumn("ids_crc32", F.crc32("ids"))
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", delete_copied_lines),
    ("near_dedup", keep_one_of_each_class),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output to Parquet before deleting the previous one."""
    docs = read_table(spark, sf_dir)
    scratch = get_results_scratch()
    previous_outputs = []
    for name, stage in STAGES:
        with temporary_results():
            docs = scratch.store(stage(spark, docs, sf_dir), name)
        scratch.free(*previous_outputs)
        previous_outputs = [docs]
    return docs


def main() -> None:
    """Run the pipeline and store one row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("tables", help="the folder with documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(start_session(), args.tables)).write.parquet(args.output)


if __name__ == "__main__":
    main()
