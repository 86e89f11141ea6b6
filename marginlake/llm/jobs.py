"""Jobs over a folder of corpus tables: each takes a session and the folder's path.

The folder holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality,
toxic), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url) as Parquet.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlake.llm import language_id
from marginlake.llm.exact_dedup import exact_copies, normalised
from marginlake.llm.filter_audit import audit_filters, repeat_failures, rule_failures
from marginlake.llm.merkle_manifest import prove_rows, row_digest
from marginlake.llm.mixing import mix_to_targets
from marginlake.llm.personal_data import personal_data
from marginlake.llm.piece_lattice import encode_pieces, load_pieces
from marginlake.llm.quality_cascade import judge_quality
from marginlake.llm.repeated_passages import repeated_passages
from marginlake.llm.token_counts import count_tokens
from marginlake.llm.url_rules import judge_urls
from marginlake.llm.vector_near_dedup import near_vectors
from marginlake.llm.weighted_minhash import near_copies

URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
             ("allow", "com/fr/"), ("block", "com/de/")]

# Share of tokens by the kind of document that its labels give: abusive texts are left out.
MIX_TARGETS = {"good": 0.9, "poor": 0.1, "toxic": 0.0}

BASE_KINDS = ("email", "ip", "card", "phone")


def read(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{path}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def kinds_of_documents(labels: DataFrame) -> DataFrame:
    """The domain of each labelled document: toxic, else good or poor by its quality."""
    return labels.select("doc_id", F.expr("CASE WHEN toxic = 1 THEN 'toxic' WHEN quality = 1 THEN 'good' "
                                          "WHEN quality = 0 THEN 'poor' END").alias("domain"))


def labelled_for_languages(documents: DataFrame) -> DataFrame:
    """The documents to learn languages from; the others measure the accuracy."""
    return documents.where(~held_out())


def held_out() -> F.Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def near_duplicate_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Link near-duplicate vectors and name the one of each group that stays."""
    return near_vectors(read(spark, path, "embeddings"))


def mix_documents(spark: SparkSession, path: str) -> DataFrame:
    """Rates at which to read documents, for a mix of good texts without abusive ones."""
    return mix_to_targets(read(spark, path, "documents"), kinds_of_documents(read(spark, path, "labels")), MIX_TARGETS)


def near_duplicate_documents(spark: SparkSession, path: str) -> DataFrame:
    """Group near-duplicate documents and name the one of each group that stays."""
    return near_copies(read(spark, path, "documents"))


def document_token_counts(spark: SparkSession, path: str) -> DataFrame:
    """Token counts of all documents, and which exceed a context of 2,048."""
    return count_tokens(read(spark, path, "documents"), tokenizer_file("word_bpe_49k.json"))


def repeated_document_passages(spark: SparkSession, path: str) -> DataFrame:
    """Passages of 50 words or more that occur more than once in the corpus."""
    return repeated_passages(read(spark, path, "documents"))


def exact_duplicate_documents(spark: SparkSession, path: str) -> DataFrame:
    """Group equal documents; the latest one, with the largest id, stays."""
    return exact_copies(read(spark, path, "documents"), keep="largest")


def judge_page_urls(spark: SparkSession, path: str) -> DataFrame:
    """Allow or block each crawled page by its URL."""
    return judge_urls(read(spark, path, "pages"), URL_RULES)


def encode_documents(spark: SparkSession, path: str) -> DataFrame:
    """The two best segmentations of all documents into pieces, and whether the best one decodes to the exact text."""
    pieces = load_pieces(tokenizer_file("piece_bpe_32k.model"))
    return encode_pieces(read(spark, path, "documents"), pieces, n=2, verify=True)


def document_languages(spark: SparkSession, path: str) -> DataFrame:
    """Predict the language of all documents from the labels of three quarters of them."""
    documents = read(spark, path, "documents")
    found = language_id.identify_languages(documents, language_id.sample_languages(labelled_for_languages(documents)))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def personal_data_in_documents(spark: SparkSession, path: str) -> DataFrame:
    """Count the personal data of each document and list where it stands."""
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
                                        ",")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    number_of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias("n_" + kind)
    return personal_data(read(spark, path, "documents")).select(
        "doc_id", *map(number_of, BASE_KINDS), F.sha2(places(base), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))


def filter_interactions(spark: SparkSession, path: str) -> DataFrame:
    """What five filters remove from each source, in every order, and which labelled documents that costs.

    A: short texts; B: texts that repeat their words; C: many capitals; D: symbols; E: repeated texts.
    """
    documents, labels = read(spark, path, "documents"), read(spark, path, "labels")
    text = F.coalesce("text", F.lit(""))
    spaced = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), "\t\n\v\f\r", text)
    words = F.array_remove(F.split(spaced, " "), "")
    capitals = F.length("text") - F.length(F.regexp_replace("text", "[A-Z]+", ""))
    worded = documents.select("doc_id", text.alias("text"), words.alias("words"))
    failures = rule_failures(worded, {
        "A": F.size("words") < 50,
        "B": 100 * F.size(F.array_distinct("words")) < 65 * F.size("words"),
        "C": 100 * capitals > 5 * F.length("text"),
        "D": F.col("text").rlike("[#$%&*|]")}) | {"E": repeat_failures(documents)}
    labelled = lambda condition: labels.where(condition).select(F.col("doc_id").alias("id"))
    found = audit_filters(documents, failures, {"good": labelled("quality = 1"), "toxic": labelled("toxic = 1")}, "source")
    return found.withColumnsRenamed({"lost_good": "good_lost", "lost_toxic": "toxic_lost"})


def document_quality(spark: SparkSession, path: str) -> DataFrame:
    """Judge the quality of all documents."""
    return judge_quality(read(spark, path, "documents"))


def document_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Prove every document against a manifest of the table, a third of them after their text lost its capitals."""
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = row_digest([*columns[:-1], F.when(F.col("text").isNotNull(), normalised("text"))])
    received = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, changed).otherwise(row_digest(columns))
    return prove_rows(read(spark, path, "documents"), "lang", columns, received=received)
