"""Run one corpus job from the command line: ``python -m modelwatch.llm JOB --data FOLDER``."""

from modelwatch.cli import main
from modelwatch.llm import jobs

CLI_JOBS = (
    jobs.score_toxicity,
    jobs.find_exact_copies,
    jobs.find_near_copies,
    jobs.remove_repeated_lines,
    jobs.scan_secrets,
    jobs.encode_and_decode,
    jobs.pack_documents,
    jobs.shard_documents,
    jobs.search_embeddings,
)

if __name__ == "__main__":
    raise SystemExit(main(offered={job.__name__: job for job in CLI_JOBS}))
