"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All stages
except the last preserve the input columns, including any extra ones. Every stage processes texts of
any length without truncation and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from stockwarden.llm.decontamination import decontaminate
from stockwarden.llm.exact_dedup import drop_duplicates
from stockwarden.llm.jaccard_join import drop_near_duplicates
from stockwarden.llm.language_id import filter_by_language, train_language_filters
from stockwarden.llm.packing import pack_documents, explode_pieces
from stockwarden.llm.queries import is_held_out
from stockwarden.session import scratch_scope, get_shared_folder
from stockwarden.sources.files import ScratchFolder
from stockwarden.sources.sinks import write_table
from stockwarden.sources.tables import open_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match no language learned from the labelled rows.

    Rows are filtered on text alone, including duplicate rows and rows with a null id or label.
    """
    return filter_by_language(docs, train_language_filters(docs.filter(~is_held_out())))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id.

    Null text is treated as empty, null ids sort last, and identical rows are kept once.
    """
    return drop_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Rows with no words or a null id never match and are kept. Rows that share an id are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every document containing a benchmark passage, since the text around a question may leak its answer.

    Null and empty texts are kept. Rows are filtered on text alone, including duplicate rows and rows with a null id.
    """
    return decontaminate(docs, open_table(spark, sf_dir, "benchmark"), max_coverage=0)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a packed sequence.

    Null text is treated as empty. Every row is packed, including duplicate rows and rows with a null id.
    """
    return explode_pieces(pack_documents(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet in the shared folder.

    Once an output is written, the stage's scratch tables and the previous output are deleted. The final
    output only exists until the application ends, so write it elsewhere to keep it.
    """
    docs = open_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = ScratchFolder(spark, get_shared_folder(spark))
        with scratch_scope():
            docs = write_table(stage(spark, docs, sf_dir), folder.location, name)
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs
