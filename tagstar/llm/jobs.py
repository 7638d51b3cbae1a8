"""Jobs over a folder of tables, one per corpus operator: ``(spark, root) -> DataFrame``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagstar.llm import exact_substrings, fuzzy_passages, mixing, neighbours, packing, pieces, quality, secret_scan, simhash, token_files, vector_codes
from tagstar.llm.common import stage
from tagstar.llm.words import encode_documents
from tagstar.session import fresh_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and list, from the files, where each document lies.

    doc_id, start (ids of all documents before it), n_tokens (end id included)
    and the CRC-32 of the document's ids as little-endian 32-bit numbers.
    """
    path = fresh_dir(spark, "token_files")
    tokens = encode_documents(_table(spark, root, "documents"), _tokenizer("word_bpe_49k.json"), end_id=2)
    token_files.write_token_files(stage(tokens, "tokens"), path)
    ids = token_files.read_token_files(spark, path)
    return ids.select("doc_id", "start", F.expr("cast(octet_length(ids) div 4 as long)").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of at most 2,048 ids and say where each piece lies.

    doc_id, piece, start, length, CRC-32 of the ids, sequence_id and offset of every piece.
    """
    packed = pack_in_sequences(_table(spark, root, "documents"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def pack_in_sequences(docs: DataFrame) -> DataFrame:
    """The pieces of ``docs`` with their ids and their places in sequences of at most 2,048 ids."""
    return packing.pack_documents(encode_documents(docs, _tokenizer("byte_bpe_50k.json"), end_id=0), capacity=2048)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every document and name its group of near duplicates by the smallest doc_id."""
    found = simhash.near_duplicates(_table(spark, root, "documents"), shingle_words=3, max_bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measure every document and keep those that are usual for their language and source."""
    return quality.judge(_table(spark, root, "documents"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Count and place the secrets in every document: known shapes and random-looking strings."""
    found = secret_scan.find_secrets(_table(spark, root, "documents"), keep=["doc_id"])
    count = lambda kind: F.size(F.filter("base", lambda x: x["kind"] == secret_scan.KINDS.index(kind))).cast("long")
    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(secret_scan.span_list(F.col("base")), 256).alias("base_sha256"), secret_scan.span_list(F.col("spans")).alias("spans"),
    )


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Remove every 400-byte string that occurs more than once; describe and return what is left.

    ``text`` is the rest of the document. A cut may fall inside a character, whose
    remaining bytes stand there as U+FFFD; ``kept_sha256`` is that of the exact bytes.
    """
    found = exact_substrings.remove_repeats(_table(spark, root, "documents"), length=400)
    size = F.octet_length("bytes").cast("long")
    left = F.make_valid_utf8(F.col("kept").cast("string"))
    return found.select("doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256"), left.alias("text"))


def shared_document_passages(spark: SparkSession, root: str) -> DataFrame:
    """List the passages of 50 words or more that a document shares, edits included, with an earlier one."""
    found = fuzzy_passages.shared_passages(_table(spark, root, "documents"), least_words=50)
    return found.select(F.col("doc").alias("doc_id"), "start", "end", F.col("source").alias("source_doc_id"), "source_start", "source_end", "n_equal")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Find the 20 nearest others of every twentieth vector."""
    vectors = _table(spark, root, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def sampled_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Sample a segmentation of every document, decode it again and compare.

    doc_id, n_pieces, the CRC-32 of the piece ids, and whether the text came back.
    """
    docs, model = _table(spark, root, "documents"), _tokenizer("piece_bpe_32k.model")
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    decoded = pieces.decode_pieces(stage(pieces.encode_pieces(keyed, model), "pieces"), model)
    back = decoded.select("doc_id", F.octet_length("ids").alias("size"), F.crc32("ids").alias("ids_crc32"), F.xxhash64("text").alias("back"))
    given = keyed.select("doc_id", F.xxhash64("text").alias("given"))
    same = (F.col("given") == F.col("back")).alias("lossless")
    return back.join(given.hint("merge"), "doc_id").select("doc_id", F.expr("cast(size div 4 as long)").alias("n_pieces"), "ids_crc32", same)


def vector_code_table(spark: SparkSession, root: str) -> DataFrame:
    """Code every vector in eight bytes, with the error of each vector and of all that share its label.

    vec_id, code (hex), error, label_error and the SHA-256 of the codebooks' components.
    """
    coded, books = vector_codes.encode_vectors(_table(spark, root, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    totals = stage(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "label_errors")
    joined = coded.join(totals, F.col("label").eqNullSafe(F.col("_label")))
    return joined.select("vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents with their sources weighted 1, 2 and 3 in turn, and say how much of each is taken.

    doc_id, size (words), source_size, the target of the document's source, and taken,
    the words that the mix reads of the document, repeats counted.
    """
    counted = mixing.count_words(_table(spark, root, "documents"))
    sources = stage(mixing.with_targets(mixing.cycle_weights(mixing.source_sizes(counted), (1, 2, 3)), most_repeats=3), "source_targets")
    read = mixing.mix(counted, sources).groupBy("row").agg(F.sum(F.col("end_word") - F.col("first_word")).alias("taken"))
    found = counted.join(read, "row", "left").join(sources, "source_key")
    return found.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
