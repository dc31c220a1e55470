"""Jobs that store, validate, rank and blend model probabilities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortlist.functions.lists import format_ranked_list
from shortlist.functions.vectors import (
    is_valid_vector,
    l1_normalize,
    top_k_classes,
    top_k_mass,
)
from shortlist.operators.audits import audit_probabilities
from shortlist.operators.blending import (
    BlendWeights,
    blend,
    blend_scores_for_ids,
    filter_valid_scores,
)
from shortlist.schema import CLUSTER, CLUSTERS, ID, MODEL, PROBS
from shortlist.sources.csv_files import list_as_text
from shortlist.sources.outputs import Outputs
from shortlist.sources.probability_store import ProbabilityStore, entry_name_of
from shortlist.sources.tables import read_table

__all__ = [
    "blend_recommendations",
    "blend_without_forest",
    "model_top_five",
    "probability_store_audit",
    "probability_store_replace",
]


def blend_recommendations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    weights: BlendWeights = BlendWeights(),
) -> DataFrame:
    """Blend the three models' stored probabilities into the top five clusters per template id.

    Writes the result file `blend_lists`.
    """
    outputs = Outputs(spark, out_dir, "blend_recommendations")
    blended = _blend_template_requests(spark, data_dir, weights)
    recommendations = outputs.table(
        "blend", blended.select(ID, CLUSTERS, "top_score", "models")
    )
    outputs.lists("blend_lists", recommendations)
    return list_as_text(recommendations)


def blend_without_forest(
    spark: SparkSession, data_dir: str, weights: BlendWeights = BlendWeights()
) -> DataFrame:
    """Blend without the forest model and compare the recommendations with the full blend's."""
    ablated_clusters = F.col("reduced")
    full_clusters = F.col(CLUSTERS)
    return (
        _blend_template_requests(spark, data_dir, weights)
        .withColumn("reduced", top_k_classes(blend(weights._replace(forest=0))))
        .select(
            ID,
            format_ranked_list(ablated_clusters).alias(CLUSTER),
            F.size(F.array_intersect(ablated_clusters, full_clusters)).alias("shared"),
            (ablated_clusters[0] == full_clusters[0]).alias("same_first"),
        )
    )


def model_top_five(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Select the top five clusters from each valid vector and write CSV partitioned by model."""
    outputs = Outputs(spark, out_dir, "model_top_five")
    probs = F.col(PROBS)
    ranked = filter_valid_scores(read_table(spark, data_dir, "model_scores")).select(
        ID,
        MODEL,
        format_ranked_list(top_k_classes(probs)).alias(CLUSTER),
        top_k_mass(probs).alias("top_mass"),
    )
    # Deduplicate after ranking to shuffle top-k lists rather than full vectors.
    recommendations = outputs.table("top_five", ranked.distinct())
    partition_col = entry_name_of(F.col(MODEL)).alias(MODEL)
    outputs.csv(
        "model_lists",
        recommendations.select(ID, CLUSTER, partition_col),
        partition_by=[MODEL],
    )
    return recommendations


def probability_store_replace(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store all probabilities, then overwrite only the forest's with valid, normalised vectors."""
    outputs = Outputs(spark, out_dir, "probability_store_replace")
    store = ProbabilityStore(spark, outputs.path("probabilities"))
    store.write_all(
        read_table(spark, data_dir, "model_scores").dropDuplicates([ID, MODEL])
    )
    if store.has("forest"):
        valid_scores = store.read(["forest"]).filter(is_valid_vector(F.col(PROBS)))
        store.write(
            valid_scores.withColumn(PROBS, l1_normalize(F.col(PROBS))), "forest"
        )
    return store.read()


def probability_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check before blending that each model has one valid vector for every template id."""
    scores = read_table(spark, data_dir, "model_scores")
    return audit_probabilities(scores, read_table(spark, data_dir, "output_template"))


def _blend_template_requests(
    spark: SparkSession, data_dir: str, weights: BlendWeights
) -> DataFrame:
    ids = read_table(spark, data_dir, "output_template").select(ID)
    return blend_scores_for_ids(
        ids, read_table(spark, data_dir, "model_scores"), weights
    )
