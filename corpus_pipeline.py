"""From raw documents to token ids: the stages that prepare a training corpus, in order.

Each stage takes the documents that the one before kept. Its result is written as Parquet to
the shared checkpoint folder and read again, so a lost executor never sends the work back
further than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from outreach.llm.byte_pairs import add_token_ids
from outreach.llm.decontamination import drop_benchmark_leaks
from outreach.llm.languages import keep_known_languages
from outreach.llm.quality_rules import keep_good_documents
from outreach.llm.similar_texts import keep_one_of_each_group
from outreach.llm.storage import stored
from outreach.sources.tables import read_table

#: (name, function of (spark, documents, folder of the tables)). All but the last keep the columns.
STAGES = [
    ("languages", keep_known_languages),
    ("quality rules", keep_good_documents),
    ("similar texts", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", add_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over `documents`: the documents worth training on, with their token ids."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
