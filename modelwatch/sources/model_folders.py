"""The folder registry: one ``models/STAGE/FOLDER/metadata.json`` per model, written by several tools."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelwatch.functions.columns import holds
from modelwatch.functions.times import timestamp_literal
from modelwatch.schemas import METRICS, STAGES

# Maps each metric column to its key in the metadata JSON.
METRIC_KEYS = dict(
    zip(METRICS, ("accuracy", "precision", "recall", "f1_score", "roc_auc"))
)

_METADATA_PATH_PATTERN = rf"\Amodels/({'|'.join(STAGES)})/([^/]+)/metadata\.json\z"
_ISO_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?\z"
_TEXT_KEYS = (
    "model_id",
    "model_name",
    "model_type",
    "promoted_from",
    "registered_at",
    "promotion_timestamp",
)
_OTHER_KEYS = (
    "stage",
    "performance_metrics",
    "metrics",
    "hyperparameters",
    "feature_columns",
)

# Every key is declared as a variant so that a type mismatch affects only that value. The envelope's
# last field is parsed only if the document is one complete JSON value with no trailing content.
_DOCUMENT_SCHEMA = (
    f"struct<{', '.join(f'{key}: variant' for key in (*_TEXT_KEYS, *_OTHER_KEYS))}>"
)
_ENVELOPE_SCHEMA = f"document {_DOCUMENT_SCHEMA}, complete boolean"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _extract_string(key: str) -> Column:
    return F.expr(
        f"if(schema_of_variant(document.{key}) = 'STRING', cast(document.{key} as string), null)"
    )


def _extract_metric(key: str) -> Column:
    """Extract a metric from ``performance_metrics``, falling back to ``metrics``.

    Serializing the value to JSON first ensures that only JSON numbers cast to double.
    """
    variant_exprs = (
        f"try_variant_get(document.{field}, '$.{key}')"
        for field in ("performance_metrics", "metrics")
    )
    return F.coalesce(
        *(F.expr(f"try_cast(to_json({expr}) as double)") for expr in variant_exprs)
    )


def scan_documents(files_df: DataFrame, stages: tuple[str, ...] = STAGES) -> DataFrame:
    """Parse each metadata file in the given stages into a typed row. Parsed values are null unless it is ``readable``.

    ``stage`` and ``folder`` come from the path, ``claimed_stage`` from the document. JSON timestamps remain strings.
    """
    stage, folder = (
        F.regexp_extract("file_path", _METADATA_PATH_PATTERN, group) for group in (1, 2)
    )
    envelope = F.concat(F.lit('{"document":'), "json_text", F.lit(',"complete":true}'))
    # Passing the parsed value through a generator prevents downstream filters from re-parsing the JSON.
    parsed_df = files_df.filter(stage.isin(*stages)).select(
        stage.alias("stage"),
        folder.alias("folder"),
        "file_path",
        "modified_at",
        F.json_object_keys("json_text").isNotNull().alias("is_object"),
        F.inline(
            F.array(F.from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS))
        ),
    )
    return parsed_df.withColumn(
        "document", F.expr("if(is_object and complete, document, null)")
    ).select(
        "stage",
        "folder",
        "file_path",
        "modified_at",
        F.isnotnull("document").alias("readable"),
        _extract_string("stage").alias("claimed_stage"),
        *(_extract_string(key).alias(key) for key in _TEXT_KEYS),
        *(_extract_metric(key).alias(name) for name, key in METRIC_KEYS.items()),
        F.expr(
            "array_size(try_cast(document.feature_columns as array<variant>)) as feature_count"
        ),
        F.expr("to_json(document.hyperparameters) as hyperparameters_json"),
        F.expr("to_json(document.feature_columns) as features_json"),
    )


def registration_time() -> Column:
    """Parse the registration timestamp, falling back to the promotion timestamp if it is missing."""
    raw_timestamp = F.coalesce("registered_at", "promotion_timestamp")
    return F.when(
        raw_timestamp.rlike(_ISO_TIMESTAMP_PATTERN),
        raw_timestamp.try_cast("timestamp_ntz"),
    )


def has_path_mismatch() -> Column:
    """Check whether a readable document's stage or model ID differs from the one in its file path."""
    return F.when(
        F.col("readable"), holds(F.expr("claimed_stage != stage or model_id != folder"))
    )


def newest_first() -> list[Column]:
    """Return sort keys: the ``registered_at`` string descending with missing values last, then ``folder``."""
    return [F.coalesce("registered_at", F.lit("")).desc(), F.col("folder")]


def promoted_files(
    metadata_df: DataFrame, target_stage: str, promoted_at: datetime
) -> DataFrame:
    """Build the metadata files that promote the models to ``target_stage``, using the ``model_files`` schema."""
    document = F.struct(
        F.col("folder").alias("model_id"),
        "model_name",
        "model_type",
        F.lit(target_stage).alias("stage"),
        F.col("stage").alias("promoted_from"),
        F.lit(promoted_at.isoformat()).alias("registered_at"),
        F.col("registered_at").alias("original_registered_at"),
        F.struct(*(F.col(name).alias(key) for name, key in METRIC_KEYS.items())).alias(
            "performance_metrics"
        ),
        F.parse_json("hyperparameters_json").alias("hyperparameters"),
        F.parse_json("features_json").alias("feature_columns"),
    )
    return metadata_df.select(
        F.format_string(f"models/{target_stage}/%s/metadata.json", "folder").alias(
            "file_path"
        ),
        timestamp_literal(promoted_at).alias("modified_at"),
        F.to_json(document, {"pretty": "true"}).alias("json_text"),
    )
