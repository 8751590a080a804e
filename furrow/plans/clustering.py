"""Clustering and decomposition jobs on points, sparse lines and embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.functions.vectors import dense_vector, sparse_vector
from furrow.operators import clustering as C
from furrow.operators.density import density_groups
from furrow.operators.decomposition import loadings_lines, pca_loadings
from furrow.operators.models import ModelStore, SavedModel, load_model
from furrow.operators.prepare import unit_length
from furrow.plans.ingest import POINT_WIDTH, kept_lines
from furrow.sinks.text import dense_prediction_lines, vector_lines, write_text
from furrow.sources import lines as L
from furrow.sources.tables import read_table, table_path
from furrow.workspace import new_run_dir

EMBEDDING_WIDTH = 64


def points(spark: SparkSession, data_dir: str, run: str, table: str = "point_lines",
           width: int = POINT_WIDTH) -> DataFrame:
    """Valid unlabelled dense rows (features array<double>), quarantine written under ``run``."""
    return L.write_parsed(L.parse_dense(kept_lines(spark, data_dir, table), width), run + "/parsed").typed


def _with_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("vec", dense_vector(F.col("features")))


def build_kmeans_model(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Euclidean k-means on point_lines: each centre, its size and the total cost; model saved."""
    run = new_run_dir(spark, "build_kmeans_model")
    data = _with_vector(points(spark, data_dir, run))
    saved = C.train_kmeans(data, k, features="vec")
    ModelStore(spark).save(saved, (table_path(data_dir, "point_lines"),))
    return C.cluster_report(data, C.ordered_centers(saved.model))


def build_gaussian_mixture(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Full-covariance mixture on point_lines: weight, mean and covariance per component."""
    run = new_run_dir(spark, "build_gaussian_mixture")
    data = _with_vector(points(spark, data_dir, run))
    saved = C.train_gmm(data, k, features="vec")
    ModelStore(spark).save(saved, (table_path(data_dir, "point_lines"),))
    return C.mixture_report(spark, C.ordered_components(saved.model))


def saved_clustering(spark: SparkSession, data_dir: str, kind: str, k: int = 5) -> SavedModel:
    inputs = (table_path(data_dir, "point_lines"),)
    store = ModelStore(spark)
    path = store.latest(kind, inputs)
    if path is None:
        (build_kmeans_model if kind == "kmeans" else build_gaussian_mixture)(spark, data_dir, k)
        path = store.latest(kind, inputs)
    return load_model(spark, path, (kind,))


def score_points(spark: SparkSession, saved: SavedModel, lines: DataFrame, run: str) -> DataFrame:
    """Assign parsed points to the saved model's clusters; write '<vector>--<n>' text."""
    rows = L.write_parsed(L.parse_dense(lines, saved.num_features), run + "/parsed").typed
    if saved.kind == "kmeans":
        centers = C.ordered_centers(saved.model)
        if len(centers) != saved.model.getK() or any(len(c) != saved.num_features for c in centers):
            raise ValueError("saved centres do not match the model's k and width")
        out = C.assign_nearest(rows, centers, distance=None)
        col = "cluster"
    elif saved.kind == "gaussian_mixture":
        out = C.assign_component(rows, C.ordered_components(saved.model))
        col = "component"
    else:
        raise ValueError(f"a {saved.kind} model does not assign points")
    out.select("file_name", "line_no", "features", col).write.parquet(run + "/scored")
    scored = spark.read.parquet(run + "/scored")
    write_text(dense_prediction_lines(scored, col, as_int=True), run + "/text")
    return scored.select("file_name", "line_no", col)


def score_kmeans_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest saved k-means centre for every valid point_lines line."""
    saved = saved_clustering(spark, data_dir, "kmeans")
    return score_points(spark, saved, kept_lines(spark, data_dir, "point_lines"),
                        new_run_dir(spark, "score_kmeans_model"))


def score_gaussian_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most probable saved mixture component for every valid point_lines line."""
    saved = saved_clustering(spark, data_dir, "gaussian_mixture")
    return score_points(spark, saved, kept_lines(spark, data_dir, "point_lines"),
                        new_run_dir(spark, "score_gaussian_mixture"))


def principal_components(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Top-k loadings of point_lines; also written as d lines of k values."""
    if not 1 <= k <= POINT_WIDTH:
        raise ValueError(f"k must be between 1 and {POINT_WIDTH}")
    run = new_run_dir(spark, "principal_components")
    data = _with_vector(points(spark, data_dir, run))
    loadings = pca_loadings(data, k, features="vec")
    loadings.write.parquet(run + "/loadings")
    out = spark.read.parquet(run + "/loadings")
    lines = loadings_lines(out)
    lines.orderBy("feature").select("text").coalesce(1).write.text(run + "/text")
    return out


def normalized_kmeans(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """k-means on unit-length points (clusters by direction); zero points stay zero."""
    run = new_run_dir(spark, "normalized_kmeans")
    data = points(spark, data_dir, run).withColumn("features", unit_length(F.col("features")))
    data = _with_vector(data)
    saved = C.train_kmeans(data, k, features="vec")
    return C.cluster_report(data, C.ordered_centers(saved.model))


def sparse_kmeans(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """k-means on sparse_query_lines kept sparse: nonzero centre entries, size, cost.

    Spark's k-means keeps sparse rows sparse and only the k centres dense.
    Clusters are numbered by descending size, then by centre.
    """
    run = new_run_dir(spark, "sparse_kmeans")
    parsed = L.write_parsed(L.parse_sparse(kept_lines(spark, data_dir, "sparse_query_lines")), run + "/parsed")
    top = parsed.typed.agg(F.max(F.array_max("indices")).alias("m")).first()["m"]
    size = 0 if top is None else int(top) + 1
    data = parsed.typed.select("indices", "values", sparse_vector(F.lit(size), F.col("indices"), F.col("values")).alias("vec"))
    saved = C.train_kmeans(data, k, features="vec")
    centers = saved.model.clusterCenters()
    # The summary's cost belongs to the centres before the last step, so it is taken anew.
    table = spark.createDataFrame([(i, c.tolist(), float(c @ c)) for i, c in enumerate(centers)], "prediction int, center array<double>, norm double")
    away = F.aggregate(
        F.zip_with("indices", "values", lambda i, v: v * (v - 2 * F.get("center", i))), F.col("norm"), lambda a, x: a + x
    )
    per_cluster = (
        saved.model.transform(data).join(F.broadcast(table), "prediction").groupBy("prediction")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(away).alias("cost")).collect()
    )
    counted = {r["prediction"]: r["n"] for r in per_cluster}
    sizes = [counted.get(i, 0) for i in range(len(centers))]
    cost = float(sum(r["cost"] for r in per_cluster))
    entries = sorted(
        ((int(sizes[i]), [float(x) for x in centers[i]]) for i in range(len(centers))),
        key=lambda e: (-e[0], e[1]),
    )
    rows = [(i, int(sum(1 for x in c if x != 0.0)), s, cost) for i, (s, c) in enumerate(entries)]
    return spark.createDataFrame(rows, "cluster int, nonzeros int, size bigint, cost double")


def embedding_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of ``embeddings`` with a full 64-value embedding (no null or NaN), as array<double>."""
    emb = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    full = (F.size("embedding") == EMBEDDING_WIDTH) & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x))
    return emb.where(full).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("features")
    )


def embedding_clusters(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """k-means (k = 10) on the embedding vectors: centre, size and total cost."""
    data = _with_vector(embedding_vectors(spark, data_dir))
    saved = C.train_kmeans(data, k, features="vec")
    return C.cluster_report(data, C.ordered_centers(saved.model))


def embedding_principal_components(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Top three principal directions of the embeddings as loadings."""
    data = _with_vector(embedding_vectors(spark, data_dir))
    return pca_loadings(data, k, features="vec")


def reduce_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates of every valid point on the top two principal directions, also written as 'c0,c1' lines."""
    run = new_run_dir(spark, "reduce_points")
    data = points(spark, data_dir, run)
    loadings = sorted(pca_loadings(_with_vector(data), 2, features="vec").collect(), key=lambda r: r["feature"])

    def along(component: int):
        direction = F.array(*[F.lit(r["loading"]) for r in loadings if r["component"] == component])
        return F.aggregate(F.zip_with("features", direction, lambda x, y: x * y), F.lit(0.0), lambda a, x: a + x)

    out = data.select("file_name", "line_no", along(0).alias("c0"), along(1).alias("c1"))
    write_text(vector_lines(out.withColumn("features", F.array("c0", "c1")), with_label=False), run + "/text")
    return out


def point_groups_and_outliers(spark: SparkSession, data_dir: str, radius: float = 5.0, min_neighbours: int = 10) -> DataFrame:
    """Natural groups of point_lines, their edges, and the outliers that would pull k-means centres away."""
    run = new_run_dir(spark, "point_groups_and_outliers")
    return density_groups(points(spark, data_dir, run), ["file_name", "line_no"], POINT_WIDTH, radius, min_neighbours)
