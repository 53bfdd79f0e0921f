"""Run the corpus operators with production settings on a directory of `<table>.parquet` tables.

Each query takes a SparkSession and the data directory and returns a DataFrame. The input tables
are `documents` (doc_id, text, lang, source), `labels` (doc_id, quality) and `embeddings` (vec_id,
embedding, label).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.curriculum import plan_curriculum, build_ramp_schedule, word_count
from tillhouse.llm.jaccard_join import cluster_by_jaccard
from tillhouse.llm.kneser_ney import KneserNeyModel
from tillhouse.llm.language import train_language_model
from tillhouse.llm.packing import chunk_documents, pack_chunks
from tillhouse.llm.parity_sketch import SimilarityConfig
from tillhouse.llm.quality import train_quality_model
from tillhouse.llm.segment_search import top_k_inner_product
from tillhouse.llm.support.encoder import get_tokenizer_path
from tillhouse.llm.support.frames import is_finite_vector
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.llm.vector_dedup import deduplicate_vectors
from tillhouse.runtime.scratch import Scratch

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_LENGTH = 4096
TOKEN_LIMIT = 512
SOURCE_WEIGHTS = (1, 2, 3)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether a row is in `fold`, by the CRC-32 of `doc_id` as a string. False for null."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th vector id.

    Components are quantized to steps of 1/64, and self-matches are excluded.
    """
    quantized = F.transform(
        "embedding", lambda component: F.floor(64 * component.cast("double"))
    )
    vectors = read_table(spark, data_dir, "embeddings").filter(
        is_finite_vector(F.col("embedding"))
    )
    vectors = vectors.select("vec_id", quantized.alias("embedding"))
    return top_k_inner_product(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def vector_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster same-label vectors with cosine similarity >= 0.93 and pick one to keep in each."""
    return deduplicate_vectors(
        read_table(spark, data_dir, "embeddings"), 0.93, within="label"
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents with Jaccard similarity >= 0.9 on 3-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return cluster_by_jaccard(docs, SimilarityConfig(words=3, percent=90)).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    score = model.score(F.col("text"))
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and count its language spans.

    A third of the documents are held out from training.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    prediction = train_language_model(docs.filter(~held_out)).identify(F.col("text"))
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("verdict.lang").alias("lang_pred"),
        F.col("verdict.score").alias("score"),
        F.size("verdict.spans").alias("n_spans"),
    )


def perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's trigram perplexity, holding out a seventh of them from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 7)
    model = KneserNeyModel.train(
        docs.filter(~held_out), Scratch(spark).path("model"), order=3
    )
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.counts.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the curriculum samples per document, ordered by first use."""
    docs = read_table(spark, data_dir, "documents")
    num_words = word_count(F.col("text")).alias("words")
    doc_sizes = Scratch(spark).save(docs.select("doc_id", "source", num_words))
    plan = plan_curriculum(
        doc_sizes, build_ramp_schedule(doc_sizes, SOURCE_WEIGHTS), F.col("words")
    )
    return plan.select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.size("positions")).alias("taken"),
        F.array_min("positions").alias("first_position"),
    ).orderBy(F.asc_nulls_last("first_position"), "doc_id")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents with more than 512 tokens."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(BYTE_TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and checksum."""
    output_dir = Scratch(spark).path("tokens")
    docs = read_table(spark, data_dir, "documents")
    write_token_files(
        docs, output_dir, get_tokenizer_path(BYTE_TOKENIZER), end_id=END_ID
    )
    tokenized_docs = read_token_files(spark, output_dir)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 4,096-token sequences and return each chunk's position."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER)
    chunks = chunk_documents(
        docs, tokenizer_path, max_length=SEQUENCE_LENGTH, end_id=END_ID
    )
    return pack_chunks(chunks.drop("id_bits", "ids"), max_length=SEQUENCE_LENGTH)
