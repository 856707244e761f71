"""From raw documents to training tokens, stage by stage.

Each stage's result is written as Parquet below the session's shared folder
and read again by the next one, so a lost executor or a stopped run costs at
most the stage at work.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from viewtrail.llm import stages
from viewtrail.session import shared_dir

STAGES = [
    ("language identification", stages.known_languages),
    ("line deduplication", stages.without_repeated_lines),
    ("near-duplicate removal", stages.one_of_each_group),
    ("benchmark decontamination", stages.without_benchmark_items),
    ("tokenization", stages.tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``."""
    target = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{target}/{k}")
        docs = spark.read.parquet(f"{target}/{k}")
    return docs
