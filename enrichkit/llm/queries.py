"""The operators applied to whole tables: ``(spark, base_dir)`` in, one row per document, page or query out."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichkit.llm import alignment, contamination, html_text, language, mixing, packing, quality, secrets, simhash, token_counts, token_files, topk
from enrichkit.llm.tables import table
from enrichkit.session import run_folder

END_ID = 2
TOKEN_LIMIT = 4096


def _remainder(parts: int) -> Column:
    """A fixed number below ``parts`` for each ``doc_id``, to hold documents out of training; 0 without ``doc_id``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts, F.lit(0))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each document is good text, learned from labels of four fifths of the documents."""
    docs, held_out = table(spark, base_dir, "documents").select("doc_id", "text"), _remainder(5) == 0
    labels = table(spark, base_dir, "labels").select("doc_id", "quality").where(~held_out)
    scored = quality.with_quality(docs, quality.learn_quality(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every vector whose id is divisible by 20."""
    vectors = table(spark, base_dir, "embeddings").select("vec_id", topk.scaled().alias("vector"))
    return topk.top_products(vectors, F.col("vec_id") % 20 == 0, 20)


def token_file_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode all documents into token files and return what these files hold of each."""
    return encode_documents(spark, table(spark, base_dir, "documents"))


def encode_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write ``docs`` as token files into the session's shared folder and list the documents in them."""
    path = run_folder(spark, "token-files")
    token_files.write_token_files(docs, path, _tokenizer("byte_bpe_50k.json"), END_ID)
    return token_files.stored_documents(spark, path)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = html_text.with_main_text(table(spark, base_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    counted = token_counts.with_token_count(docs, _tokenizer("piece_bpe_32k.model"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return counted.select("doc_id", n_bytes, "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the known forms, and all spans as ``kind:start:end``."""
    found = secrets.with_secrets(table(spark, base_dir, "documents").select("doc_id", "text"))
    of = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    count = lambda kind: F.size(of(kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    known = ("assign", "access", "hex")
    return found.select("doc_id", *map(count, known), F.sha2(listed(of(*known)), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the documents."""
    docs, held_out = table(spark, base_dir, "documents").select("doc_id", "text", "lang"), _remainder(4) == 2
    found = language.with_language(docs.drop("lang"), language.learn_profiles(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "language.lang_pred", "language.score")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark items that documents contain: ``doc_id``, ``item_id`` and the part of the item's shingles found."""
    found = contamination.contained_items(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "item_id", "containment")


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near copies it belongs to."""
    found = simhash.near_copy_components(table(spark, base_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words a mix of all sources, weighted 1, 2, 3 in turn, takes of every document."""
    return mixing.mix_sources(table(spark, base_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def packed_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every piece of every document lies after packing all of them into sequences of 4,096 tokens."""
    pieces = packing.pack_documents(table(spark, base_dir, "documents"), _tokenizer("word_bpe_49k.json"), END_ID)
    length = (F.octet_length("ids") / 4).cast("long").alias("length")
    return pieces.select("doc_id", "start", length, F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def aligned_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two tokenizers align in every document, and how common these alignments are in all."""
    docs = table(spark, base_dir, "documents")
    aligned = alignment.align_tokens(docs, _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    counted = alignment.with_link_counts(aligned.select("row", "doc_id", "n_a", "n_b", "n_groups", "pairs", digest))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
