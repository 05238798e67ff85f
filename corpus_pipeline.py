"""From raw documents to token ids of a training mix.

``STAGES`` lists the steps in order.  Each takes (spark, docs, sf_dir) and
returns a DataFrame; all but the last keep the columns of ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession

from driftload.llm import queries

STAGES = [
    ("quality_rules", queries.keep_repetition_free),
    ("exact_dedup", queries.keep_one_of_equal),
    ("near_dedup", queries.keep_one_of_near),
    ("source_mix", queries.mix),
    ("byte_bpe", queries.encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the table ``documents`` in ``sf_dir``."""
    return queries.run_stages(spark, sf_dir, STAGES)
