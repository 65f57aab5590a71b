"""Jobs that apply the operators to the tables in a data directory.

The tables are ``documents`` (doc_id, text, ...), ``labels`` (doc_id, toxic) and ``embeddings`` (vec_id,
embedding). Jobs that can be expressed in plain SQL are followed by an equivalent DuckDB query.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelwatch.llm.bpe import ID_BYTES, BytePairCodec
from modelwatch.llm.exact_dedup import collapse_whitespace, mark_exact_duplicates
from modelwatch.llm.jaccard_join import Similarity, cluster_near_duplicates
from modelwatch.llm.line_dedup import drop_repeated_lines
from modelwatch.llm.packing import SEQUENCE_LENGTH, tokenize_and_chunk, pack_chunks
from modelwatch.llm.secret_scan import RULES, find_secrets
from modelwatch.llm.sharding import write_shards
from modelwatch.llm.texts import configure_arrow_batch_size
from modelwatch.llm.top_k import top_inner_products
from modelwatch.llm.toxicity import (
    REJECTION_THRESHOLD,
    ToxicityTagger,
    TrainingSettings,
    fit_on_labels,
)
from modelwatch.runtime import new_shared_path


def read_input(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from ``data_dir``. Also sets the session's Arrow batch size to handle long texts."""
    configure_arrow_batch_size(spark)
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def resolve_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary's local path. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets.

    The per-kind counts and ``base_sha256`` cover plaintext secrets; ``spans`` also includes encoded ones. Spans
    are formatted as ``kind:start:end``, with offsets in code points. Secret values are not returned.
    """

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings,
                lambda finding: F.concat_ws(
                    ":", finding.kind, finding.start, finding.end
                ),
            ),
            ",",
        )

    def count_findings(kind: str) -> Column:
        return (
            F.size(F.filter(plaintext_findings, lambda finding: finding.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    plaintext_findings = F.filter(
        "findings", lambda finding: F.size(finding.encodings) == 0
    )
    scanned = read_input(spark, data_dir).select(
        "doc_id", find_secrets("text").alias("findings")
    )
    return scanned.select(
        "doc_id",
        *(count_findings(rule.kind) for rule in RULES),
        F.sha2(format_spans(plaintext_findings), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
        (F.size("findings") - F.size(plaintext_findings))
        .cast("long")
        .alias("n_encoded"),
    )


def pack_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    sequence_length: int = SEQUENCE_LENGTH,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack all documents into training sequences and return each chunk's position."""
    return build_packing_layout(
        read_input(spark, data_dir), sequence_length, tokenizer_dir
    )


def build_packing_layout(
    docs: DataFrame,
    sequence_length: int = SEQUENCE_LENGTH,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Tokenize, chunk and pack the documents, replacing each chunk's token ids with a checksum."""
    codec = BytePairCodec.from_tokenizer_json(
        resolve_vocabulary_path("byte_bpe_50k.json", tokenizer_dir)
    )
    chunks = tokenize_and_chunk(docs, codec, sequence_length=sequence_length)
    with_checksums = chunks.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_chunks(with_checksums, sequence_length)


def encode_and_decode(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    codec = BytePairCodec.from_ranks(
        resolve_vocabulary_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    encoded = read_input(spark, data_dir).select(
        "doc_id", codec.encode("text").alias("ids")
    )
    return encoded.select(
        "doc_id",
        F.expr(f"length(ids) div {ID_BYTES}").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def find_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept among its exact duplicates, comparing texts with whitespace collapsed."""
    return mark_exact_duplicates(
        read_input(spark, data_dir),
        carry=[F.sha2(collapse_whitespace("text"), 256).alias("text_sha256")],
    )


EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       row_number() OVER (same ORDER BY doc_id NULLS LAST) = 1 AS kept, sha256(collapsed) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS collapsed FROM documents)
WINDOW same AS (PARTITION BY collapsed)
"""


def find_near_copies(
    spark: SparkSession, data_dir: str, *, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, based on the Jaccard similarity of shingles."""
    return cluster_near_duplicates(read_input(spark, data_dir), similarity=similarity)


def remove_repeated_lines(
    spark: SparkSession, data_dir: str, *, min_chars: int = 0, min_lines: int = 1
) -> DataFrame:
    """Remove from each document the runs of lines that contain a word and occur earlier in the corpus."""
    docs = read_input(spark, data_dir).select("doc_id", "text")
    return drop_repeated_lines(docs, min_chars=min_chars, min_lines=min_lines)


def shard_documents(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    max_bytes: int = 16 * 1024**2,
) -> DataFrame:
    """Write the documents to shards of at most ``max_bytes`` of text, and return each document's shard and size."""
    text_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    sharded_docs = write_shards(
        read_input(spark, data_dir),
        "doc_id",
        text_bytes,
        max_bytes,
        output or new_shared_path(spark),
    )
    return sharded_docs.select("doc_id", "shard", text_bytes.alias("n_bytes"))


def score_toxicity(
    spark: SparkSession,
    data_dir: str,
    *,
    training: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Return each document's toxicity score and toxic spans. A third of the ids are held out from training."""
    docs = read_input(spark, data_dir)
    tagged = docs.select(
        "doc_id", train_tagger(spark, data_dir, training).tag("text").alias("found")
    )
    predicted = (
        (F.col("found.score") >= REJECTION_THRESHOLD).cast("int").alias("predicted")
    )
    return tagged.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "found.score",
        predicted,
        "found.spans",
    )


def train_tagger(
    spark: SparkSession, data_dir: str, training: TrainingSettings = TrainingSettings()
) -> ToxicityTagger:
    """Fit a toxicity tagger on the labelled documents in ``data_dir``, excluding the holdout set."""
    labels = read_input(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_on_labels(read_input(spark, data_dir), labels, training=training)


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def search_embeddings(
    spark: SparkSession, data_dir: str, *, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the ``k`` highest inner products for each vector whose id is divisible by ``query_every``.

    Components are first quantised to floor(256 * x), so that scores are exact integers.
    """
    quantise_expr = "transform(embedding, x -> if(abs(x) < double('inf'), floor(256 * double(x)), null))"
    vectors = read_input(spark, data_dir, "embeddings").select(
        "vec_id", F.expr(quantise_expr).alias("embedding")
    )
    return top_inner_products(
        vectors.filter(F.col("vec_id") % query_every == 0), vectors, k
    )


TOP_INNER_PRODUCTS_SQL = """
WITH quantised AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM quantised q JOIN quantised v ON q.vec_id % 50 = 0 AND q.vec_id <> v.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""
