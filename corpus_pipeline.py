"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes
the full output of the previous stage. All stages but the last preserve the columns of ``docs``,
including extra columns of any name. Every stage reads texts of any length without truncation and
returns an empty DataFrame for empty input.

Usage: ``python corpus_pipeline.py <data folder> <output folder>``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from citelapse.llm import queries
from citelapse.llm.mixing import mix
from citelapse.llm.packing import pack_pieces
from citelapse.llm.quality import filter_by_quality
from citelapse.llm.simhash import drop_near_copies
from citelapse.llm.suffix_dedup import remove_repeated_spans
from citelapse.plans.workspace import scratch_path, temporary_tables
from citelapse.session import build_session
from citelapse.sources.folders import require_absent
from citelapse.sources.tables import write_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and empty texts.

    Only the text is scored, so duplicate rows are kept or dropped together and nulls in other
    columns have no effect.
    """
    return filter_by_quality(
        docs, queries.quality_model(spark, sf_dir), queries.QUALITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group.

    Null ids sort last and a row hash breaks ties, so only one of several identical rows is kept.
    Null and empty texts are treated as duplicates of each other.
    """
    return drop_near_copies(docs, queries.SHINGLE_WORDS, queries.MAX_DIFFERING_BITS)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove text spans that occurred earlier, and drop documents that become empty.

    Null and empty texts pass through unchanged, null ids sort last, and duplicate rows have the
    same spans removed.
    """
    return remove_repeated_spans(docs, queries.WINDOW_BYTES)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample, upsample and truncate documents to meet each source's word budget.

    Null and empty texts are dropped. Null sources and ids are treated as ordinary values, and
    every duplicate row is counted.
    """
    return mix(docs, queries.rotating_recipe())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a packed sequence.

    A null or empty text yields only the EOS token. Null ids stay null, and every duplicate row is
    packed.
    """
    return pack_pieces(
        queries.token_pieces_with_checksum(docs), queries.SEQUENCE_TOKENS
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeats", cut_repeats),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final result.

    Each stage's output is written to ``<output_dir>/<stage>``, by default in the shared workspace,
    and read back as the next stage's input. Intermediate tables are cleaned up after each stage.
    """
    output_dir = output_dir or scratch_path(spark, "pipeline")
    require_absent(spark, output_dir)
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with temporary_tables(spark):
            docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


def main() -> None:
    """Parse the command-line arguments and run the pipeline."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder to write, with one table for each stage")
    args = parser.parse_args()
    run(build_session("citelapse corpus pipeline"), args.data_dir, args.output)


if __name__ == "__main__":
    main()
