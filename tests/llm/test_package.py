"""Tests for the package's CLI and executor dependencies."""

import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import DataFrameWriter

from modelwatch.cli import main
from modelwatch.llm import jobs
from modelwatch.llm.__main__ import CLI_JOBS
from modelwatch.llm.bpe import BytePairCodec
from modelwatch.llm.jaccard_join import Similarity
from modelwatch.llm.license_scan import scan_licenses
from modelwatch.llm.toxicity import ToxicityTagger
from tests.llm.corpus import table


def test_cli_fails_on_findings_and_invalid_settings(spark, medium_data):
    jobs_by_name = {job.__name__: job for job in CLI_JOBS}
    assert (
        main(
            ["scan_secrets", "--data", medium_data, "--fail-if", "spans != ''"],
            jobs_by_name,
        )
        == 1
    )
    with pytest.raises(SystemExit):
        main(
            [
                "find_near_copies",
                "--data",
                medium_data,
                "--set",
                'similarity={"forest": {"trees": 1}}',
            ],
            jobs_by_name,
        )


def test_pickled_task_functions_run_without_package_installed(tmp_path):
    codec = BytePairCodec.from_ranks(
        jobs.resolve_vocabulary_path("byte_bpe_50k.tiktoken")
    )
    payload = cloudpickle.dumps(
        [Similarity(), codec.encode_batch, ToxicityTagger()._tag_batch]
    )
    script = "import pickle, sys, pyarrow; sys.modules['modelwatch'] = None\n"
    script += "for function in pickle.load(sys.stdin.buffer)[1:]: function(pyarrow.array(['naïve text']))"
    subprocess.run(
        [sys.executable, "-c", script], input=payload, cwd=tmp_path, check=True
    )


def test_sharding_and_license_scan_use_no_python_udfs(spark, small_data, monkeypatch):
    def record_plan_and_write(writer, *args):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args)

    plans = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    jobs.shard_documents(spark, small_data)
    scan_licenses(
        table(spark, [("LICENSE", "All rights reserved.")], "path string, text string")
    )
    assert plans and not any(
        keyword in plan for plan in plans for keyword in ("Python", "Pandas", "Arrow")
    )
