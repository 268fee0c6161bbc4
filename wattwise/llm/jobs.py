"""The text jobs, one function per job taking ``(spark, root)``.

``root`` is the folder of the tables; vocabulary files come from the folder
that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwise.llm import (
    chat_format,
    embedding_links,
    embedding_whitening,
    near_duplicates,
    packing,
    page_text,
    periodic_runs,
    quality_rules,
    secret_links,
    source_mixing,
    text_scoring,
    token_counts,
)
from wattwise.llm.texts import read, stored


def linked_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Number of near-duplicates of each embedding, at a cosine of 0.9 or more, and its group."""
    return embedding_links.link_embeddings(read(spark, root, "embeddings"))


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of each document under a word-frequency model and under an attention model, both trained on most of the table."""
    return text_scoring.score_texts(read(spark, root, "documents"), packing.default_tokenizer("byte_bpe_50k.tiktoken"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it has more than 4096 tokens."""
    return token_counts.count_tokens(read(spark, root, "documents"), packing.default_tokenizer("piece_bpe_32k.model"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each web page."""
    return page_text.extract_pages(read(spark, root, "pages"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents repeated and shuffled so that small sources weigh more: each source's share follows its size to the power 0.7."""
    docs = read(spark, root, "documents")
    return source_mixing.mix_sources(docs, source_mixing.tempered_weights(docs))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the secrets in each document.

    ``base_sha256`` is a checksum of the spans that are always reported;
    ``spans`` also has the weak candidates that a complementary part supports.
    """
    found = secret_links.find_secrets(read(spark, root, "documents"))
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"].isin(secret_links.BASE))
    return found.select(
        "doc_id",
        *(of(kind).alias(f"n_{kind}") for kind in secret_links.BASE),
        F.sha2(secret_links.span_text(base), 256).alias("base_sha256"),
        secret_links.span_text(F.col("spans")).alias("spans"),
    )


def packed_digests(docs: DataFrame) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids instead of the ids."""
    pieces = packing.token_pieces(docs, packing.default_tokenizer("word_bpe_49k.json"))
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(digests)


def packed_tokens(docs: DataFrame) -> DataFrame:
    """The token ids of each piece of each document, with its place in the training sequences.

    Only keys and lengths are packed; the places are joined to the ids by key.
    """
    pieces = packing.token_pieces(docs, packing.default_tokenizer("word_bpe_49k.json"))
    pieces = stored(pieces.withColumn("key", F.monotonically_increasing_id()), "token-pieces")
    places = packing.pack(pieces.select("key", "length")).drop("length")
    return pieces.join(places, "key").drop("key")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return packed_digests(read(spark, root, "documents"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates of each document, and the one document of each group to keep."""
    return near_duplicates.near_duplicates(read(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word and line counts of each document, and whether it passes the fixed and the learned quality rules."""
    docs = read(spark, root, "documents")
    rules = quality_rules.learn_rules(quality_rules.labelled_measures(docs, read(spark, root, "labels")))
    return quality_rules.quality_verdicts(docs, rules)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding's place on the four strongest principal components, in standard deviations."""
    return embedding_whitening.whiten_embeddings(read(spark, root, "embeddings"))


def formatted_chats(events: DataFrame) -> DataFrame:
    """Rebuild conversations from their event logs, write them as training texts and check these by reading them back.

    Returns sizes and checksums of the turns and of the learned text, both as
    the formatted text gives them.
    """
    chats = chat_format.render_chats(chat_format.final_turns(events))
    chats = chats.select("conv_id", "segments", chat_format.formatted(F.col("segments")).alias("formatted"))
    chats = chats.select("conv_id", "formatted", chat_format.read_back(F.col("formatted")).alias("turns"), chat_format.learned_text(F.col("segments")).alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def document_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of words in each document: their number, the longest one and checksums of all runs and of the collapsed text."""
    found = periodic_runs.find_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
