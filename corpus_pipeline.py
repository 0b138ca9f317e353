"""Preprocess raw documents into token ids for training, in five stages.

Each stage takes the full output of the previous one. All but the last are filters that return the
remaining rows unchanged, with all their input columns. Every stage returns empty output for empty
input, and texts are never truncated.

When run as a script, it checkpoints each stage's output and resumes where an earlier run stopped.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridtally.llm import (
    decontamination,
    exact_dedup,
    language_id,
    near_dedup,
    pieces,
    tables,
)
from gridtally.llm.builds import CorpusBuild
from gridtally.runtime import build_session
from gridtally.storage import materialize


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is ambiguous between two languages.

    The model is fitted on the rows with a `lang` label and applied to labeled and unlabeled rows
    alike. If no row is labeled, only texts without letters are dropped.
    """
    return language_id.drop_unidentified(docs, language_id.fit(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Null text equals empty; null ids rank last."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate group, and all rows without words or an id."""
    return near_dedup.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that overlap the benchmark in `sf_dir` by 5% or more. Null texts are kept."""
    return decontamination.drop_contaminated(docs, tables.read_benchmark(spark, sf_dir))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ids and check the round trip. Null text has no ids."""
    return pieces.encode(docs, pieces.PieceModel.load())


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each to Parquet on shared storage."""
    docs = tables.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pending stages and print the document count after each stage."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--tables", required=True, help="folder with the documents and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the stages of this one input"
    )
    options = parser.parse_args(argv)
    build = CorpusBuild(build_session(), STAGES, options.tables, options.output)
    build.run()
    build.funnel().show(truncate=False)


if __name__ == "__main__":
    main()
