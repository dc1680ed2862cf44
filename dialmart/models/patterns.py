"""Journey clustering and association rules between modules and call results."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialmart.calls.records import deduplicate_calls
from dialmart.functions.conditions import all_not_null
from dialmart.operators.joins import lookup_join
from dialmart.scratch import checkpoint, materialise

_MAX_VECTOR_SIZE = 2**31 - 1
_JOURNEYS_PER_TASK = 100_000
# Modules and results share one item array, so a one-character prefix distinguishes them.
_MODULE_TAG, _RESULT_TAG = "m", "r"


def cluster_journeys(
    modules: DataFrame, num_clusters: int = 8, seed: int = 42
) -> DataFrame:
    """Return each call's distinct module count and the k-means cluster of its module set.

    Most calls share a few journeys, so k-means is fitted on the distinct journeys, weighted by
    call count.
    """
    calls = checkpoint(
        modules.filter(all_not_null("ivr_id", "module_name"))
        .select("ivr_id", "module_name")
        .distinct()
        .groupBy("ivr_id")
        .agg(
            F.count("*").alias("modules"),
            F.collect_list("module_name").alias("journey"),
        )
        .withColumn("journey", F.sort_array("journey"))
    )
    journeys = checkpoint(calls.groupBy("journey").agg(F.count("*").alias("calls")))
    num_journeys = journeys.count()
    if num_journeys == 0:
        return calls.select("ivr_id", "modules", F.lit(0).alias("cluster"))

    # Initial centroids are sampled by row position, so partitioning and order must be deterministic.
    num_partitions = 1 + num_journeys // _JOURNEYS_PER_TASK
    sorted_journeys = journeys.repartition(
        num_partitions, "journey"
    ).sortWithinPartitions("journey")
    features = checkpoint(vectorize_journeys(sorted_journeys))
    # The block solver fails when there are fewer journeys than clusters.
    kmeans = KMeans(
        k=num_clusters,
        seed=seed,
        solver="row",
        weightCol="calls",
        predictionCol="cluster",
    )
    model = kmeans.fit(features)
    assignments = model.transform(features).select("journey", "cluster")
    return lookup_join(calls, assignments, ["journey"], "inner").drop("journey")


def vectorize_journeys(journeys: DataFrame) -> DataFrame:
    """Add `features`, a sparse vector with one dimension per distinct module name in `journey`."""
    vectorizer = CountVectorizer(
        vocabSize=_MAX_VECTOR_SIZE, inputCol="journey", outputCol="features"
    )
    return vectorizer.fit(journeys).transform(journeys)


def mine_association_rules(
    calls: DataFrame, modules: DataFrame, support_denominator: int = 100
) -> DataFrame:
    """Mine association rules from module sets to call results with FP-growth.

    A rule needs a support of at least 1 / `support_denominator` among the calls that have a
    result, and a confidence of at least 0.5.
    """
    results = checkpoint(
        deduplicate_calls(calls.filter(all_not_null("ivr_result")), "ivr_result")
    )
    num_calls = results.count()
    min_count = -(-num_calls // support_denominator)
    # Subtract 0.5 so that floating-point error cannot raise the count threshold by one.
    fp_growth = FPGrowth(minSupport=(min_count - 0.5) / num_calls if num_calls else 1.0)
    frequent_itemsets = fp_growth.fit(
        checkpoint(_build_baskets(results, modules, min_count))
    ).freqItemsets

    def extract_items(tag: str) -> Column:
        tagged = F.filter(F.sort_array("items"), lambda item: item.startswith(tag))
        return F.transform(tagged, lambda item: F.substr(item, F.lit(2)))

    itemsets = materialise(
        frequent_itemsets.select(
            extract_items(_MODULE_TAG).alias("names"),
            F.get(extract_items(_RESULT_TAG), 0).alias("ivr_result"),
            "freq",
        )
    )
    has_result = all_not_null("ivr_result")
    has_modules = F.size("names") > 0
    antecedents = itemsets.filter(~has_result).select(
        "names", F.col("freq").alias("set_calls")
    )
    prior = (F.col("freq") / num_calls).alias("prior")
    priors = itemsets.filter(~has_modules).select("ivr_result", prior)
    rules = itemsets.filter(has_result & has_modules).withColumnRenamed(
        "freq", "rule_calls"
    )
    confidence = F.col("rule_calls") / F.col("set_calls")
    return (
        lookup_join(rules.join(antecedents, "names"), priors, ["ivr_result"])
        .filter(F.col("rule_calls") * 2 >= F.col("set_calls"))
        .select(
            F.array_join("names", ",").alias("modules"),
            "ivr_result",
            "set_calls",
            "rule_calls",
            confidence.alias("confidence"),
            (confidence / F.col("prior")).alias("lift"),
        )
    )


def _build_baskets(results: DataFrame, modules: DataFrame, min_count: int) -> DataFrame:
    """Build a basket of each call's modules and result, pruning modules too rare for any rule."""
    valid_modules = modules.filter(all_not_null("ivr_id", "module_name")).select(
        "ivr_id", "module_name"
    )
    frequent_modules = (
        valid_modules.groupBy("module_name").count().filter(F.col("count") >= min_count)
    )
    visited_modules = (
        lookup_join(valid_modules, frequent_modules, ["module_name"], "left_semi")
        .groupBy("ivr_id")
        .agg(
            F.collect_set(F.concat(F.lit(_MODULE_TAG), "module_name")).alias("visited")
        )
    )
    result_item = F.concat(F.lit(_RESULT_TAG), "ivr_result")
    items = F.array_append(F.coalesce("visited", F.array()), result_item)
    return results.join(visited_modules, "ivr_id", "left").select(items.alias("items"))
