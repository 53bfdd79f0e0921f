"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages
except the last preserve the input schema, including extra columns with any name. Texts are never
truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.curriculum import (
    sort_in_training_order,
    plan_curriculum,
    build_ramp_schedule,
    word_count,
)
from tillhouse.llm.jaccard_join import drop_near_duplicates
from tillhouse.llm.language import train_language_model
from tillhouse.llm.packing import chunk_documents, pack_chunks
from tillhouse.llm.parity_sketch import SimilarityConfig
from tillhouse.llm.quality import train_quality_model
from tillhouse.llm.queries import (
    END_ID,
    SEQUENCE_LENGTH,
    SOURCE_WEIGHTS,
    WORD_TOKENIZER,
    read_table,
)
from tillhouse.llm.support.encoder import get_tokenizer_path
from tillhouse.runtime.scratch import Scratch

MIN_QUALITY = 0.5
MIN_LANGUAGE_SHARE = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the `labels` table.

    Scores depend only on the text, so duplicates score the same and nulls elsewhere are ignored.
    Null or empty text gets the model's prior. Ties pass, so all rows pass if there are no labels.
    """
    model = train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(model.score(F.col("text")) >= MIN_QUALITY)


def keep_clear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents with no letters or no language covering at least half of the words.

    This also drops null and empty texts. The model is trained on `lang` but predicts from the text
    only, so rows with a null `lang` can pass. If `lang` is null in every row, all rows are dropped.
    """
    prediction = train_language_model(docs).identify(F.col("text"))
    return docs.filter(prediction["score"] >= MIN_LANGUAGE_SHARE)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact and near duplicates.

    At most one row is kept per id. Rows with a null id or no words are not clustered.
    """
    return drop_near_duplicates(docs, SimilarityConfig(words=5, percent=80))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the source weights, sorted in training order.

    Upsampled copies keep their id. Null is a separate source. Rows with no words are never sampled.
    """
    schedule = build_ramp_schedule(docs, SOURCE_WEIGHTS)
    return sort_in_training_order(
        plan_curriculum(docs, schedule, word_count(F.col("text")))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its packed token ids and position in a sequence.

    Every input row is packed, including duplicates. Null or empty text yields only the end token.
    """
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER)
    chunks = chunk_documents(
        docs, tokenizer_path, max_length=SEQUENCE_LENGTH, end_id=END_ID
    )
    return pack_chunks(chunks, max_length=SEQUENCE_LENGTH)


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_clear_language),
    ("near_duplicates", keep_one_of_each),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared scratch directory."""
    scratch = Scratch(spark)
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir))
    return docs
