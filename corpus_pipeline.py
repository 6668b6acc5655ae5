"""From raw documents to packed training sequences, one stored stage after another.

    python corpus_pipeline.py <folder with the tables>
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from staylens.llm.decontaminate import drop_benchmark_text
from staylens.llm.jaccard_join import keep_one_per_class
from staylens.llm.language_id import keep_known_languages
from staylens.llm.packing import pack_stage
from staylens.llm.quality import keep_good_documents
from staylens.session import build_session, new_run_folder
from staylens.sources.tables import read_table

#: Each stage takes (spark, documents, folder of the tables) and returns what the next one reads.
STAGES = [
    ("quality", keep_good_documents),
    ("language", keep_known_languages),
    ("near duplicates", keep_one_per_class),
    ("decontamination", drop_benchmark_text),
    ("packing", pack_stage),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the stored documents; each stage's result is written before the next one begins."""
    docs, folder = read_table(spark, root, "documents"), new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run(build_session("corpus"), sys.argv[1]).groupBy().count().show()
