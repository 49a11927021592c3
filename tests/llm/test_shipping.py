"""Test that operator code is serialized with tasks, so workers don't need the package installed."""

import os
import subprocess
import sys
from pathlib import Path

import quotemill
from tests.llm.corpus import make_document_rows, generate_words, write_corpus

SCRIPT = """
import sys
from datetime import datetime

package_home, data = sys.argv[1:]
sys.path.insert(0, package_home)

from quotemill.jobs import jobs_in
from quotemill.llm import jobs, tables, warc
from quotemill.session import build_session

quick_start = {"spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1"}
spark = build_session("local[2]", {"spark.sql.shuffle.partitions": "2", **quick_start})
for name, job in jobs_in(jobs).items():
    assert job(spark, data).collect(), name
warc.write_archives(tables.read_table(spark, data, "pages"), "archives", datetime(2024, 1, 1))
assert warc.index_records(warc.read_archives(spark, "archives")).collect()
"""


def test_all_jobs_run_when_workers_cannot_import_package(spark, tmp_path):
    rows = make_document_rows(generate_words(0, 80) + [f"end{i}"] for i in range(12))
    data_dir = write_corpus(
        tmp_path,
        documents=rows,
        labels=[{"doc_id": n, "quality": n % 2, "toxic": n % 2} for n in range(12)],
        benchmark=[{"item_id": 1, "text": rows[0]["text"]}],
        pages=[{"page_id": 1}],
    )
    command = [
        sys.executable,
        "-c",
        SCRIPT,
        str(Path(quotemill.__file__).parents[1]),
        data_dir,
    ]
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    subprocess.run(command, cwd=tmp_path, env=environment, check=True, timeout=600)
