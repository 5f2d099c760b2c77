"""Learning the firewall's verdicts from connection features.

Labels come from the verdict table: a connection (cid) whose verdict rows all
read exactly ``Blocked`` is positive, all exactly ``Allowed`` negative, any
other mix unlabelled. Features use only that connection's trace rows: the
destination port, the destination's /16 network, the source's /24 network,
the protocol and the packet word, each as a categorical token. Tokens are
hashed into a sparse vector and a logistic regression is fitted with Spark
ML, which trains with distributed gradient aggregation (no data on the
driver beyond the model's coefficients).
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def verdict_labels(verdicts: DataFrame, positive: str = "Blocked", negative: str = "Allowed") -> DataFrame:
    """``(cid, label)`` for connections whose verdicts agree; label 1.0 means blocked."""
    agg = verdicts.where(F.col("cid").isNotNull()).groupBy("cid").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.when(F.col("status") == positive, 1).otherwise(0)).alias("_pos"),
        F.sum(F.when(F.col("status") == negative, 1).otherwise(0)).alias("_neg"))
    label = F.when(F.col("_pos") == F.col("_n"), 1.0).when(F.col("_neg") == F.col("_n"), 0.0)
    return agg.select("cid", label.alias("label")).where(F.col("label").isNotNull())


def connection_features(trace: DataFrame) -> DataFrame:
    """``(cid, tokens)``: the distinct categorical tokens of each connection's rows."""
    dst_port = F.regexp_extract("dst", r"\.([0-9]+):?$", 1)
    dst_net = F.regexp_extract("dst", r"^([0-9]+\.[0-9]+)\.", 1)
    src_net = F.regexp_extract("src", r"^([0-9]+\.[0-9]+\.[0-9]+)\.", 1)
    tokens = F.array(
        F.concat(F.lit("port="), F.coalesce(dst_port, F.lit(""))),
        F.concat(F.lit("dnet="), F.coalesce(dst_net, F.lit(""))),
        F.concat(F.lit("snet="), F.coalesce(src_net, F.lit(""))),
        F.concat(F.lit("proto="), F.coalesce(F.col("protocol"), F.lit("?"))),
        F.concat(F.lit("word="), F.coalesce(F.col("word"), F.lit("?"))),
        F.concat(F.lit("port_proto="), F.coalesce(dst_port, F.lit("")), F.lit("/"),
                 F.coalesce(F.col("protocol"), F.lit("?"))))
    return (trace.where(F.col("cid").isNotNull())
            .select("cid", F.explode(tokens).alias("token"))
            .groupBy("cid").agg(F.array_sort(F.collect_set("token")).alias("tokens")))


def is_held_out(cid_col: str = "cid", modulus: int = 5):
    """Labelled connections reserved for evaluation: ``cid % modulus == 0``."""
    return F.pmod(F.col(cid_col), F.lit(modulus)) == 0


def fit_and_score(trace: DataFrame, verdicts: DataFrame, num_features: int = 1 << 14,
                  reg_param: float = 0.01, max_iter: int = 50) -> tuple[DataFrame, float]:
    """Fit on labelled, non-held-out connections and score every traced connection.

    Returns ``(scores, held_out_auc)`` where ``scores`` is ``(cid, p_blocked)``
    for each distinct non-null cid of the trace.
    """
    feats = HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features,
                      binary=True).transform(connection_features(trace))
    labelled = feats.join(verdict_labels(verdicts), "cid")
    train = labelled.where(~is_held_out())
    held_out = labelled.where(is_held_out())
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                               maxIter=max_iter).fit(train)
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                              metricName="areaUnderROC")
    auc = evaluator.evaluate(model.transform(held_out))
    scores = model.transform(feats).select(
        "cid", vector_to_array("probability").getItem(1).alias("p_blocked"))
    return scores, auc
