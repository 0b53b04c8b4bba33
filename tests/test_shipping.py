"""Test that the application ships the library to workers that do not have it installed. The lead is synthetic."""

import os
import subprocess
import sys
from pathlib import Path

import leadflow
from tests.support import message

APPLICATION_SCRIPT = """
import sys
library, tables = sys.argv[1:]
sys.path.insert(0, library)

from leadflow.plans.inference import bounded_async_inference
from leadflow.session import build_session
from leadflow.streaming.agent_jobs import lead_scoring_job

spark = build_session(master="local[2]", settings={"spark.python.worker.reuse": "false"})
print(lead_scoring_job(spark, tables).first().status)
print(bounded_async_inference(spark, tables).first().status)
"""


def test_streaming_and_batch_jobs_run_without_library_installed_on_workers(
    make_tables, tmp_path
):
    leads = [message(10, {"lead_data": {"name": "Ada"}, "context": "Promising."})]
    tables = make_tables(incoming_leads=leads, researched_leads=leads)
    command = [
        sys.executable,
        "-c",
        APPLICATION_SCRIPT,
        str(Path(leadflow.__file__).parents[1]),
        tables.folder,
    ]
    isolation_kwargs = {"cwd": tmp_path, "env": {**os.environ, "PYTHONPATH": ""}}
    result = subprocess.run(
        command, capture_output=True, text=True, timeout=300, **isolation_kwargs
    )
    assert result.stdout.split() == ["ok", "ok"], result.stderr
