"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Every stage except the last returns the same columns as ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm.decontamination import drop_contaminated
from tallymill.llm.language import drop_unidentified, train_dictionaries
from tallymill.llm.near_duplicates import drop_near_duplicates
from tallymill.llm.ordered_packing import pack_in_order
from tallymill.llm.personal_data import mask_personal_data
from tallymill.llm.tokens import unpack_pieces
from tallymill.scratch import materialize
from tallymill.sources.tables import open_tables


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language dictionaries on labeled documents and drop documents with no clear match.

    Null and empty texts are also dropped. If no document has a label, the result is empty.
    """
    return drop_unidentified(docs, train_dictionaries(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents where at least 5% of the text overlaps the ``benchmark`` table."""
    return drop_contaminated(docs, open_tables(spark, sf_dir)["benchmark"])


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII with placeholders and recompute ``n_chars``. No documents are dropped."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents in order into 1,024-token sequences.

    Returns one row per piece, with its ``ids`` and position.
    """
    pieces_df = unpack_pieces(pack_in_order(docs, 1024, end_id=0))
    return pieces_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_quotes),
    ("pii", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, writing each result as Parquet to shared scratch space."""
    docs = open_tables(spark, sf_dir)["documents"]
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
