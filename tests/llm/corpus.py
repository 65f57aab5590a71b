"""Helpers for building small test corpora. All generated text is synthetic."""

import base64
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import tiktoken
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from modelwatch.llm.bpe import SPLIT_PATTERN
from modelwatch.llm.jobs import resolve_vocabulary_path

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "size",
    "rank",
    "bucket",
    "digest",
    "kept",
    "lines",
    "runs",
    "own",
    "hash",
    "_salt",
    "a.b c",
)


def table(spark, rows, schema="doc_id long, text string"):
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def with_conflicting_columns(docs_df):
    return docs_df.withColumns(
        {
            name: F.lit(name if len(name) % 2 else None).cast("string")
            for name in CONFLICTING_COLUMNS
        }
    )


def assert_conflicting_columns_preserved(result_df):
    expected = tuple(name if len(name) % 2 else None for name in CONFLICTING_COLUMNS)
    assert {
        tuple(row)
        for row in result_df.select(
            *(f"`{name}`" for name in CONFLICTING_COLUMNS)
        ).collect()
    } == {expected}


def collect_multiset(df, *columns):
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def generate_words(count, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices("aeinorst", k=rng.randint(2, 7))) for _ in range(count)]


def read_document_texts(data_dir):
    return [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    ]


def nulls_last(doc_id):
    return doc_id is None, doc_id or 0


def build_tiktoken_encoder(pattern=SPLIT_PATTERN):
    lines = (
        Path(resolve_vocabulary_path("byte_bpe_multi_50k.tiktoken"))
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "multi", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def build_huggingface_encoder():
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
