"""Prepare a corpus for training, stage by stage.

Each stage takes the session, the documents that its predecessor kept and the folder of the
corpus tables, and returns a DataFrame.  All but the last return the columns of the
documents; the last returns what a trainer reads, the piece ids of each document.

The first three stages decide on narrow tables of keys, which they store.  The texts stay
where they are as long as those tables are small enough for Spark to broadcast, and are
shuffled once otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlake.llm import jobs, language_id
from marginlake.llm.exact_dedup import exact_copies
from marginlake.llm.mixing import mix_to_targets
from marginlake.llm.piece_lattice import encode_pieces, load_pieces
from marginlake.llm.weighted_minhash import near_copies
from marginlake.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def with_keys(docs: DataFrame) -> DataFrame:
    """Add ``key``: the document's id, or for a missing one a number made from the text, above usual ids."""
    made = F.shiftrightunsigned(F.xxhash64("text"), 2).bitwiseOR(F.lit(1 << 62))
    return docs.withColumn("key", F.coalesce("doc_id", made))


def in_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in which a language is found, and fill in a missing ``lang``; texts without letters go.

    Rows are told apart by a hash of id and text, as ids can be missing or repeat.
    """
    samples = language_id.sample_languages(jobs.labelled_for_languages(docs))
    rows = docs.withColumn("row", F.xxhash64("doc_id", "text"))
    found = stored(language_id.identify_languages(rows, samples, id_column="row"), "languages")
    unnamed = rows.where("lang IS NULL").select("row")
    changes = stored(found.join(unnamed, "row", "left_semi").unionByName(found.where(F.col("lang_pred") == language_id.UNKNOWN))
                     .select("row", "lang_pred").dropDuplicates(["row"]), "language-changes")
    filled = rows.join(changes, "row", "left").where(F.coalesce("lang_pred", F.lit("")) != language_id.UNKNOWN)
    return filled.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each id, and then one document of each group of equal texts.

    Of different texts with the same id, the one with the smallest hash stays.  Rows without
    an id are documents of their own, known by 128 bits of hashes of their text.
    """
    missing = F.col("doc_id").isNull()
    made = [F.when(missing, F.xxhash64(F.lit(seed), "text")).otherwise(0) for seed in (1, 2)]
    rows = docs.withColumns({"key": F.struct(missing, F.coalesce("doc_id", F.lit(0)), *made), "version": F.xxhash64("text")})
    repeated = stored(rows.groupBy("key").agg(F.min("version").alias("version"), F.count("*").alias("n")).where("n > 1"),
                      "repeated-ids").drop("n")
    one_each = rows.join(repeated, ["key", "version"], "left_semi").dropDuplicates(["key"])
    single = rows.join(repeated, "key", "left_anti").unionByName(one_each)
    copies = stored(exact_copies(single, id_column="key").where("NOT kept").select("key"), "copies")
    return single.join(copies, "key", "left_anti").select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    rows = with_keys(docs)
    copies = stored(near_copies(rows, id_column="key").where("NOT kept").select("key"), "near-copies")
    return rows.join(copies, "key", "left_anti").select(docs.columns)


def mixed_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents by their rates, for the target share of each kind."""
    kinds = jobs.kinds_of_documents(jobs.read(spark, sf_dir, "labels"))
    rows = with_keys(docs)
    rates = mix_to_targets(rows.withColumn("doc_id", F.col("key")), kinds, jobs.MIX_TARGETS)
    copies = rates.where("copies > 0").select(F.col("doc_id").alias("key"), "copies")
    return rows.join(copies, "key").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents into SentencePiece ids."""
    pieces = load_pieces(jobs.tokenizer_file("piece_bpe_32k.model"))
    return encode_pieces(docs, pieces).select("doc_id", "ids", F.size("ids").alias("n_pieces"))


STAGES = [
    ("language identification", in_known_languages),
    ("exact deduplication", without_copies),
    ("near-duplicate removal", without_near_copies),
    ("mixing to target weights", mixed_to_targets),
    ("piece encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is stored and read again."""
    docs = jobs.read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"corpus-stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
