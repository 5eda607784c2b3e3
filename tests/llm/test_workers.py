"""The corpus jobs run where only the driver can import the package."""

import os
import subprocess
import sys

REPO = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
import corpus_pipeline
from gatehouse.llm import language_model, spelling, toxicity
from gatehouse.sources.tables import read_table

spark = SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4").config("spark.checkpoint.dir", "checkpoints").getOrCreate()

def importable(batches):
    import importlib.util
    for b in batches:
        yield b.slice(0, 1 if importlib.util.find_spec("gatehouse") else 0)

assert spark.range(4).mapInArrow(importable, "id long").count() == 0
for job in (toxicity.toxicity_job, language_model.language_model_job, corpus_pipeline.run):
    assert job(spark, sys.argv[2]).count() > 0
assert spelling.group_variants(spelling.count_words(read_table(spark, sys.argv[2], "documents"))).count() > 0
print("all ran")
"""


def test_jobs_without_the_package_on_the_workers(tmp_path, sf0001):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", SCRIPT, REPO, sf0001], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600)
    assert "all ran" in done.stdout, done.stderr[-3000:]
