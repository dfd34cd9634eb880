"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All but
the last preserve the ``documents`` columns and any extra columns, regardless of their names or
null values. Texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelbook.llm.documents import read_documents
from barrelbook.llm.jaccard import drop_near_duplicates
from barrelbook.llm.packing import TOKENIZER_FILE, tokenize_and_split, pack_pieces
from barrelbook.llm.personal_data import mask_personal_data
from barrelbook.llm.repeats import remove_repeats
from barrelbook.llm.repetition import drop_repetitive
from barrelbook.llm.staging import staging
from barrelbook.llm.tokens import get_vocabulary_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or too repetitive.

    Null and empty texts count as too short. A ratio equal to its threshold passes, and duplicate
    rows are kept.
    """
    return drop_repetitive(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster connected by a Jaccard similarity of at least 0.8.

    Identical rows are deduplicated. Null and empty texts match no other document and are kept.
    """
    return drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every passage of at least 200 bytes that occurs more than once.

    Documents emptied by this are dropped, including duplicate rows of that length. Null texts
    are kept.
    """
    return remove_repeats(docs)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask addresses, card numbers and phone numbers with placeholder tags.

    No rows are added or dropped, and null and empty texts are unchanged.
    """
    return mask_personal_data(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack chunks into 2048-token sequences, with each chunk's token IDs and checksum.

    A null or empty text yields one token. Duplicate rows are each packed; a hash breaks ties.
    """
    packed_df = pack_pieces(
        tokenize_and_split(docs, get_vocabulary_path(TOKENIZER_FILE))
    )
    return packed_df.withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, staging intermediate results as Parquet."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with staging(spark) as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        # Packing checkpoints its chunks, so the result stays valid after staging tables are deleted.
        return final_stage(spark, docs, sf_dir)
