"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the previous stage's output and a data directory for any other inputs. All but the last preserve their
input columns. Null or empty text counts as clean and passes every stage; from the second stage on, null is treated as
empty. Text length is unbounded, rows with the same ID are kept or dropped together unless their texts are classified
differently, rows with a null ID are never treated as duplicates, and empty input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.functions.columns import column, get_column_type
from epitally.llm import jobs
from epitally.llm.decontamination import drop_contaminated
from epitally.llm.jaccard import drop_near_duplicates
from epitally.llm.lines import drop_shared_lines
from epitally.llm.toxicity import drop_toxic
from epitally.llm.workspace import workspace
from epitally.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(
        docs, jobs.train_toxicity_chain(spark, sf_dir), ["toxic"], jobs.TOXIC_ABOVE
    )


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that also appear in a document with a lower ID, and recompute ``n_chars``.

    Documents reduced to whitespace are dropped too: they are duplicates that later stages could no longer detect.
    """
    other_cols = F.struct(
        *(column(name) for name in docs.columns if name != "text")
    ).alias("others")
    updated_cols = {
        "text": F.col("text"),
        "n_chars": F.length("text").cast(get_column_type(docs, "n_chars") or "long"),
    }
    deduped_df = drop_shared_lines(docs.select("doc_id", "text", other_cols)).filter(
        r"n_dropped = 0 OR text RLIKE r'\S'"
    )
    return deduped_df.select(
        *(
            updated_cols.get(name, F.col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest ID in each cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and assign each chunk a position in a training sequence."""
    return jobs.build_packing_plan(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_shared_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each stage's output as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, packing_stage) = STAGES
    with workspace(spark) as ws:
        for _, stage in cleaning_stages:
            docs = ws.store(stage(spark, docs, sf_dir))
        return ws.keep(packing_stage(spark, docs, sf_dir))
