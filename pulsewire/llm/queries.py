"""Training-data jobs over a tables folder, each a function of ``(spark, tables_dir)``.

The operators in this package return texts, ids, spans and files; these jobs
apply them to whole tables and return digests of the results, one row per
document, page or query.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsewire.catalog import read_table
from pulsewire.llm import (
    byte_bpe, decontamination, html_text, language_id, line_dedup, lm_scoring, manifest, near_dedup,
    personal_data, substring_dedup, token_shards, topk_search, vector_codes,
)
from pulsewire.llm.arrow_batches import bound_batches
from pulsewire.session import run_folder


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column, parts: int) -> Column:
    """Whether a document belongs to the part that models never learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == 2, F.lit(False))


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document by a model that learned from three quarters of the labelled ones."""
    bound_batches(spark)
    docs = read_table(spark, tables_dir, "documents")
    model = language_id.train(docs.where(~held_out(F.col("doc_id"), 4)))
    found = language_id.identify(docs, model)
    return found.select("doc_id", held_out(F.col("doc_id"), 4).alias("held_out"), "lang_pred", "score", "ambiguous")


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and the decoded bytes of every document."""
    bound_batches(spark)
    ranks = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    docs = read_table(spark, tables_dir, "documents")
    encoded = docs.select("doc_id", byte_bpe.encode_text(F.col("text"), ranks).alias("ids"))
    decoded = encoded.withColumn("decoded", byte_bpe.decode_ids(F.col("ids"), ranks))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_shard_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, size and checksum of every document's ids, read back from the token shards written for it."""
    bound_batches(spark)
    shards = token_shards.write_shards(
        read_table(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json"),
        f"{run_folder(spark, 'token-shards')}/shards",
    )
    return token_shards.read_documents(shards).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    bound_batches(spark)
    return html_text.extract_main_text(read_table(spark, tables_dir, "pages"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of each vector whose id is divisible by 50, among all others."""
    bound_batches(spark)
    vectors = read_table(spark, tables_dir, "embeddings").select(
        "vec_id", topk_search.whole_components(F.col("embedding")).alias("vector")
    )
    return topk_search.nearest_vectors(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near-duplicates of every document, and whether it is the one to keep."""
    bound_batches(spark)
    return near_dedup.near_duplicates(read_table(spark, tables_dir, "documents"))


def repeated_document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line that repeats in the documents, exactly or nearly, with its group and whether it is kept."""
    bound_batches(spark)
    return line_dedup.repeated_lines(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark questions found in documents, also with other values in them."""
    return decontamination.find_benchmark(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document after removing the strings that earlier ones have."""
    bound_batches(spark)
    found = substring_dedup.remove_repeats(read_table(spark, tables_dir, "documents"))
    return found.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document by a model that learned from six sevenths of them."""
    bound_batches(spark)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = lm_scoring.score_texts(docs, docs.where(~held_out(F.col("doc_id"), 7)))
    return found.select("doc_id", held_out(F.col("doc_id"), 7).alias("held_out"), *found.columns[1:])


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight-part code of every embedding, with its error, that of its label, and a digest of the codebooks."""
    bound_batches(spark)
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"), "label")
    codes, books = vector_codes.encode_vectors(vectors)
    found = vector_codes.with_label_error(codes)
    return found.select("vec_id", "code", "error", "label_error", F.lit(vector_codes.codebooks_digest(books)).alias("codebooks_sha256"))


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle proof of every document, checked against rows of which a seventh was tampered with.

    Tampering adds 1 to ``n_chars``, so only those rows with a count must fail.
    """
    docs = read_table(spark, tables_dir, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    changed = [F.col("n_chars") + 1 if i == 3 else field for i, field in enumerate(fields)]
    tampered = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.lit(False)) & F.col("n_chars").isNotNull()
    leaves = docs.select("doc_id", "lang", manifest.row_digest(*fields).alias("leaf"),
                         F.when(tampered, manifest.row_digest(*changed)).alias("changed"))
    built = manifest.build_manifest(leaves, group="lang", order="doc_id", leaf="leaf")
    folded = manifest.fold(F.coalesce("row.changed", "row.leaf"), F.col("path"))
    return built.select(
        "row.doc_id", "row.leaf", "subroot", "root", manifest.proof_digest(F.col("path")).alias("proof_sha256"), folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what patterns find, and all spans with what the tagger adds."""
    bound_batches(spark)
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    tagger = personal_data.learn_from_texts(docs, "text")
    found = docs.select("doc_id", personal_data.find_personal_data(F.col("text"), tagger).alias("found"))
    order = F.create_map(*[F.lit(x) for i, kind in enumerate(personal_data.KINDS) for x in (kind, i)])

    def listed(spans: Column) -> Column:
        placed = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], order[s["kind"]], s["end"], s["kind"].alias("kind"))))
        return F.array_join(F.transform(placed, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found.known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *[count(kind) for kind in personal_data.KINDS],
        F.sha2(listed(F.col("found.known")).cast("binary"), 256).alias("base_sha256"),
        listed(F.concat("found.known", "found.added")).alias("spans"),
    )
