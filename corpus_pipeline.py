"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the source table directory.
All but the last preserve the input schema. Each stage inherits its operator's handling of
edge-case rows: see ``tillwise.llm.documents``.

    spark-submit corpus_pipeline.py SOURCE OUTPUT
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tillwise import build_session
from tillwise.llm.decontamination import drop_contaminated
from tillwise.llm.documents import materialize_result
from tillwise.llm.packing import pack_documents
from tillwise.llm.quality import drop_low_quality
from tillwise.llm.queries import (
    PACKING_END_ID,
    add_piece_checksums,
    read_table,
    load_default_encoder,
    build_default_quality_rules,
)
from tillwise.llm.simhash import drop_near_duplicates
from tillwise.llm.substrings import remove_duplicate_substrings


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and incompressible documents. Null and empty texts count as short."""
    return drop_low_quality(docs, build_default_quality_rules(spark, sf_dir, docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id (nulls last) per SimHash group. Identical rows are deduplicated too."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove 50-word passages that also occur under a smaller id, and drop rows this empties."""
    return remove_duplicate_substrings(docs, min_words=50)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table. Null texts never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each piece's token ids and sequence position. A null text yields one end token."""
    return add_piece_checksums(
        pack_documents(docs, load_default_encoder(spark, PACKING_END_ID))
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each stage's output as Parquet.

    Each intermediate table is deleted once the next is written, so at most two exist at a time.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return read_table(spark, sf_dir, "documents")
        *upstream, (_, stage_fn) = stages
        return materialize_result(
            spark, lambda: stage_fn(spark, run_stages(upstream), sf_dir)
        )

    return run_stages(STAGES)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "source", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
