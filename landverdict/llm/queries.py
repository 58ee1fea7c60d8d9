"""The operators of this package with production parameters, each over its whole tables.

Every function takes a session and the folder that holds the tables as Parquet.
Tokenizer files come from the folder named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landverdict.llm import collocations, decontamination, language, packing, quality, repeats, secret_scan, simhash, token_counts, token_store
from landverdict.streaming.workspace import fresh_folder, work_root

SEQUENCE_TOKENS = 2048
END_ID = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_corpus(docs: DataFrame) -> DataFrame:
    """Training sequences of 2,048 tokens; equal texts and near copies count as one duplicate cluster."""
    return packing.pack_documents(packing.token_lengths(docs, _tokenizer("word_bpe_49k.json")), SEQUENCE_TOKENS, signature_col="signature")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_corpus(_table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat benchmark passages, and of which items."""
    found = decontamination.benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["first"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def secret_model(docs: DataFrame) -> secret_scan.SecretModel | None:
    """Trained on candidates of about 20,000 documents, labelled by the known patterns."""
    return secret_scan.fit(*secret_scan.labelled_findings(docs))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: counts of the known kinds, a digest of their spans, and all spans."""
    docs = _table(spark, folder, "documents")
    found = secret_scan.find_secrets(docs, secret_model(docs))
    of = lambda kind: F.filter("secrets", lambda s: s["kind"] == kind)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["first"].cast("string"), s["end"].cast("string"))), ",")
    return found.select(
        "doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in secret_scan.KINDS),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "learned")), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token ids, then tell where each document lies in the store and the checksum of its ids as read back."""
    store = fresh_folder(work_root(spark), "tokens")
    token_store.write_tokens(_table(spark, folder, "documents"), store, _tokenizer("word_bpe_49k.json"), END_ID)
    return token_store.read_tokens(spark, store).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of each document and the smallest id in its group of near copies."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document; a third of all documents, by checksum of their id, is never learnt from."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = quality.train(docs.where(~held_out), labels.where(~held_out))
    return quality.score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and unigram tokens of each document."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"))


def _document_languages(docs: DataFrame) -> DataFrame:
    """A document's source stands for the host; it has no address."""
    return language.identify(docs, language.train_text_model(docs), declared_col="lang", host_col="source", suffix_col=None)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Most probable language of each document from its text, its declared language and its source."""
    return _document_languages(_table(spark, folder, "documents"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Most probable language of each web page from its text, markup, address suffix and host."""
    model = language.train_text_model(_table(spark, folder, "documents"))
    return language.identify(language.page_evidence(_table(spark, folder, "pages")), model).withColumnRenamed("doc_id", "page_id")


def in_known_language(docs: DataFrame) -> DataFrame:
    """The documents whose language is known, with all their columns."""
    rejected = _document_languages(docs).where("not accepted").select(F.col("doc_id").alias("__rejected")).distinct()
    return docs.join(rejected, F.col("doc_id").eqNullSafe(F.col("__rejected")), "left_anti")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats 100 bytes or more of earlier text, and a digest of the rest."""
    found = repeats.cut_repeats(_table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["first"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 most telling phrases of each language, with the counts that their scores come from."""
    return collocations.collocations(_table(spark, folder, "documents"))
