"""CSV exports and learned models on the small tables."""

from __future__ import annotations

import glob

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from stylepulse import jobs


def test_return_propensity_is_calibrated(spark):
    from tests.conftest import data_root

    source = f"{data_root()}/sf0.01"
    scored = jobs.return_propensity_model(spark, source)
    returned = (
        spark.read.parquet(f"{source}/return_export.parquet")
        .where("order_line_id is not null").select("order_line_id").distinct().withColumn("y", F.lit(1.0))
    )
    labelled = scored.join(returned, "order_line_id", "left").fillna(0.0, ["y"])
    stats = labelled.agg(F.avg("p_return"), F.avg("y"), F.min("p_return"), F.max("p_return"), F.count("*"),
                         F.countDistinct("order_line_id")).collect()[0]
    mean_p, share, lo, hi, n, distinct = stats
    assert 0.0 <= lo and hi <= 1.0 and n == distinct > 0
    assert abs(mean_p - share) <= 0.05
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_return", labelCol="y").evaluate(labelled)
    assert auc > 0.5


def test_demand_model_covers_selling_styles(spark, tiny_dir):
    out = jobs.demand_forecast_model(spark, tiny_dir)
    rows = out.collect()
    assert rows and all(r["model_units"] >= 0 and r["model_event_units"] >= r["model_units"] for r in rows)
    assert len({r["style_id"] for r in rows}) == len(rows)
