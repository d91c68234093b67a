"""Persona clusters: grouping users by the terms of their searches.

Each user becomes a sparse vector over hashed terms (term presence, so a
crawler's millions of clicks weigh no more than its vocabulary), weighted by
inverse document frequency and L2-normalised, so that k-means with Euclidean
distance groups users by cosine similarity of interests.  Everything runs
in Spark ML: the vectors never leave the executors, and k-means iterates
with distributed passes.

Cluster centres are dense vectors of ``features`` doubles that every task
receives each iteration, so the hash space is kept at 2**16: a few hundred
kilobytes per centre, while collisions barely move coarse persona clusters.

Each cluster is described by its most used terms, computed with a
per-cluster top-k over (cluster, term) totals.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.operators import rank
from searchlens.session import materialize


def user_term_sets(term_user_counts: DataFrame) -> DataFrame:
    """``user_id, terms``: the distinct terms of every user."""
    return term_user_counts.groupBy("user_id").agg(F.collect_set("term").alias("terms"))


def cluster_users(term_user_counts: DataFrame, k: int = 8, features: int = 1 << 16,
                  seed: int = 7, max_iter: int = 15, top_terms: int = 5) -> DataFrame:
    """``user_id, cluster, cluster_users, cluster_terms`` for every user with
    at least one term.

    The counts are written once first: fitting IDF, fitting k-means, assigning
    clusters and describing them each read them again.
    """
    term_user_counts = materialize(term_user_counts, "term_user_counts")
    users = materialize(user_term_sets(term_user_counts), "user_terms")
    model = Pipeline(stages=[
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=features, binary=True),
        IDF(inputCol="tf", outputCol="tfidf"),
        Normalizer(inputCol="tfidf", outputCol="features", p=2.0),
        KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features",
               predictionCol="cluster"),
    ]).fit(users)
    assigned = model.transform(users).select("user_id", F.col("cluster").cast("int"))
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_users"))
    term_totals = (term_user_counts.join(assigned, "user_id")
                   .groupBy("cluster", "term").agg(F.sum("cnt").alias("cnt")))
    described = (rank.top_k_per_key(term_totals, "cluster", top_terms, "cnt", "term")
                 .groupBy("cluster").agg(F.array_sort(F.collect_list(F.struct("pos", "term")))
                                         .alias("_t"))
                 .select("cluster", F.array_join(F.transform("_t", lambda x: x["term"]), " ")
                         .alias("cluster_terms")))
    return assigned.join(sizes, "cluster").join(described, "cluster", "left").select(
        "user_id", "cluster", "cluster_users", "cluster_terms")
