"""The failure model on rows with a known signal, and the approximate summaries against exact ones."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F
from clusterlens.operators import model
from clusterlens.sources.parquet import load_catalog
from clusterlens.sources.rows import load_rows


def test_failure_model_learns_a_planted_signal(spark):
    rng = random.Random(11)
    deps, devs = [], [{"username": f"u{i}", "password": "x", "anzianita": ["junior", "senior"][i % 2]} for i in range(20)]
    for i in range(3000):
        env = ["sviluppo", "test", "produzione"][i % 3]
        size = rng.randint(1, 9)
        p_fail = 0.85 if env == "produzione" and size > 5 else 0.08
        outcome = "failed" if rng.random() < p_fail else ("success" if i % 17 else "running")
        deps.append({"nome": f"d{i}", "ambiente": env, "esito": outcome, "num_servizi": size,
                     "username_developer": f"u{i % 20}"})
    cat = load_rows(spark, {"deployments": deps, "developers": devs})
    scored = model.deployment_failure_model(cat)
    assert scored.count() == 3000
    assert scored.where((F.col("failure_probability") < 0) | (F.col("failure_probability") > 1)).count() == 0
    assert model.held_out_auc(scored) > 0.8
    assert scored.where("split = 'unlabelled'").count() == sum(1 for d in deps if d["esito"] == "running")
