"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termwise.llm.corpus import read_table, store
from termwise.llm.decontamination import drop_contaminated
from termwise.llm.jaccard_join import drop_near_duplicates
from termwise.llm.jobs import build_chunk_report, resolve_tokenizer_path
from termwise.llm.packing import pack_documents
from termwise.llm.personal_data import redact_personal_data
from termwise.llm.quality_rules import drop_low_quality
from termwise.sources.journal import Journal


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Identical texts get the same result."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, the one with the lowest id. Rows with no words or no id are not clustered."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII in every document and recompute `n_chars` if present. Null texts stay null."""
    redacted = redact_personal_data(docs)
    return (
        redacted.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return the chunks with their ids. A null or empty text becomes one EOS token."""
    return build_chunk_report(pack_documents(docs, resolve_tokenizer_path()), "ids")


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, writing each result to the shared working directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


def run_resumable(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Run all stages like `run`, with checkpoints so that an interrupted run resumes after its last completed stage.

    Each stage writes a new Parquet directory under `output_dir` and is only then recorded in the
    `progress` journal, so partial output is never read. An output directory is tied to one version of
    one input: a different `sf_dir` raises ValueError, and changed tables need a new output directory.
    """
    journal = Journal(spark, f"{output_dir}/progress")
    progress = journal.last()[1] or {"input": sf_dir, "finished": {}}
    if progress["input"] != sf_dir:
        raise ValueError(f"{output_dir} holds a run over {progress['input']}")
    docs = read_table(spark, sf_dir, "documents")
    completed_stages = progress["finished"]
    for name, stage in STAGES:
        if name not in completed_stages:
            stage_dir = f"{name}-{uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{stage_dir}")
            completed_stages[name] = stage_dir
            journal.add(len(completed_stages), progress)
        docs = spark.read.parquet(f"{output_dir}/{completed_stages[name]}")
    return docs
