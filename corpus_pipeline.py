"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory. All but the last
preserve the input schema. Null texts and texts without words are dropped in the first stage,
duplicate rows in the second, and empty input produces empty output throughout. Every stage also
handles these cases when run on its own, and processes very long texts without truncation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewarden.llm import recipe
from stagewarden.llm.curriculum import assign_schedules_round_robin, mix_sources
from stagewarden.llm.exact_dedup import drop_exact_duplicates
from stagewarden.llm.jaccard_join import drop_near_duplicates
from stagewarden.llm.packing import pack_by_retrieval
from stagewarden.llm.quality_classifier import drop_low_quality
from stagewarden.storage.scratch import materialize, materialize_result


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled data in ``sf_dir``.

    Identical texts get the same prediction.
    """
    return drop_low_quality(docs, recipe.quality_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose texts are identical apart from whitespace.

    Keeps the longest text, breaking ties by lowest id. Null texts and texts without words all count
    as duplicates of each other.
    """
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (5-word shingles, Jaccard threshold 0.75).

    Null texts and texts without words match nothing and are kept. Identical rows are deduplicated.
    """
    return drop_near_duplicates(docs)


def mix_by_curriculum(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, and sort into training order.

    Null texts and texts without words are never sampled. Position ties are broken by document id.
    """
    return mix_sources(docs, assign_schedules_round_robin(docs, recipe.SCHEDULES))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack lexically similar documents into sequences, and return the chunks with their token ids.

    Seed documents retrieve neighbours from the whole mix. A document's training position is its row
    position in the sorted table: Spark numbers the part files of a sorted table in order, and rows
    not read from a file keep their partition order. Sequence ids increase with the position of each
    sequence's first document.
    """
    file_number = F.regexp_extract(
        F.input_file_name(), r"part-(\d+)[^/]*$", 1
    ).try_cast("long")
    position = F.struct(
        file_number, F.input_file_block_start(), F.monotonically_increasing_id()
    )
    tokenizer = recipe.tokenizer_file()
    eod_token_id = recipe.END_OF_DOCUMENT_ID
    chunks = pack_by_retrieval(docs, tokenizer, eod_token_id, position=position)
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("source_mixing", mix_by_curriculum),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""

    def run_stages() -> DataFrame:
        docs = recipe.read_corpus_table(spark, sf_dir, "documents")
        *filters, (_, pack) = STAGES
        for _, stage in filters:
            docs = materialize(stage(spark, docs, sf_dir))
        return pack(spark, docs, sf_dir)

    return materialize_result(run_stages)
