"""From raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes the session, the previous stage's output, and the corpus folder, from which it
reads labels or benchmark items. Every stage except the last preserves the input schema.
All stages accept an empty table, and treat null or empty texts as texts with no words.
Texts are never split, so even a very long one must fit in the memory of a single task.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from logtally.llm.corpus import read_table
from logtally.llm.decontamination import drop_contaminated
from logtally.llm.mixing import mix_documents
from logtally.llm.queries import (
    SOURCE_MIX,
    read_training_labels,
    write_and_digest_tokens,
)
from logtally.llm.simhash import drop_near_duplicates
from logtally.llm.toxicity import drop_toxic, train_toxicity_model
from logtally.session import build_session
from logtally.sources.scratch import scratch_scope, create_scratch_folder
from logtally.sources.tables import write_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labeled documents and drop those it flags. Duplicate rows get the same result."""
    return drop_toxic(
        docs, train_toxicity_model(docs, read_training_labels(spark, sf_dir))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash group. Texts with no words form a single group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Duplicate rows get the same result."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to match the target mix. Texts with no words are dropped."""
    return mix_documents(docs, SOURCE_MIX)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to token files and return each row's location and checksum."""
    return write_and_digest_tokens(docs, folder)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, token_folder: str | None = None) -> DataFrame:
    """Run all stages on the corpus, materializing intermediate results as Parquet in shared scratch space.

    The token files persist after the application exits only if a new or empty ``token_folder`` is given.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        stage_output_path = f"{create_scratch_folder(spark, name)}/rows"
        with scratch_scope():
            docs = write_table(stage(spark, docs, sf_dir), stage_output_path)
    return write_tokens(spark, docs, sf_dir, token_folder)


def main() -> None:
    """Run the pipeline from the command line: ``python corpus_pipeline.py <corpus> <tokens>``, or via ``spark-submit``."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("tokens", help="a new or empty folder for the token files")
    args = parser.parse_args()
    n_docs, n_tokens = (
        run(build_session(), args.corpus, args.tokens)
        .selectExpr("count(*)", "sum(n_tokens)")
        .first()
    )
    print(f"wrote {n_docs} documents with {n_tokens or 0} tokens to {args.tokens}")


if __name__ == "__main__":
    main()
