"""Predict categories for content types and records that the lookup table cannot categorize.

Both models are naive Bayes classifiers over tokens, trained in a single pass over the examples.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiretally.functions.urls import url_host, url_without_scheme
from wiretally.models.naive_bayes import NaiveBayes, count_tokens, tokenize_features
from wiretally.operators.enrich import collect_categories, lookup_keys, with_categories
from wiretally.operators.running import with_running_totals
from wiretally.plans.audits import content_type_traffic
from wiretally.schema import DOWNLINK, REPLY_CODE, UPLINK, URL

# Hold out one in every N labeled examples for model evaluation.
HOLD_OUT_EVERY = 5


def categorize_unknown_types(edr: DataFrame, lookup: DataFrame) -> DataFrame:
    """Predict a category for each content type missing from the lookup, using only its text.

    These rows have ``kind`` 'unknown'. Every fifth lookup key is excluded from training and also
    scored, with ``kind`` 'held_out', so that prediction accuracy can be evaluated.
    """
    labeled = collect_categories(lookup).filter(F.size("categories") > 0)
    keys = with_running_totals(labeled, ["content_type"], {"rows": F.lit(1)})
    is_held_out = F.col("running_rows") % HOLD_OUT_EVERY == 0
    tokens = _tokenize_content_type(F.col("content_type")).alias("tokens")
    examples = keys.filter(~is_held_out).select(
        tokens, F.explode("categories").alias("label")
    )
    model = NaiveBayes(count_tokens(examples))

    traffic = content_type_traffic(edr).filter(F.col("content_type") != "")
    held_out = keys.filter(is_held_out).join(traffic, "content_type", "left")
    unknown = traffic.join(lookup_keys(lookup), "content_type", "left_anti")

    def prepare_inputs(df: DataFrame, kind: str) -> DataFrame:
        hits = F.zeroifnull("hits").alias("hits")
        return df.select("content_type", F.lit(kind).alias("kind"), hits, tokens)

    inputs = prepare_inputs(held_out, "held_out").union(
        prepare_inputs(unknown, "unknown")
    )
    return model.classify_texts(inputs).withColumnRenamed(
        "predicted", "predicted_category"
    )


def train_category_model(edr: DataFrame, lookup: DataFrame, model_path: str) -> None:
    """Train a category classifier on URL, byte counts and reply code; save it to a new path."""
    examples = _build_record_examples(edr, lookup).filter("is_training")
    count_tokens(examples.withColumnRenamed("true_category", "label")).write.parquet(
        model_path
    )


def infer_missing_category(
    edr: DataFrame, lookup: DataFrame, model_path: str
) -> DataFrame:
    """Use the saved model to predict a category for every record outside the training set.

    This covers records whose header doesn't map to exactly one category, and held-out records,
    which include their ``true_category``.
    """
    examples = _build_record_examples(edr, lookup).filter("not is_training")
    model = NaiveBayes(edr.sparkSession.read.parquet(model_path))
    predictions = model.classify_features(examples, list(_record_features()))
    category = F.col("predicted").alias("predicted_category")
    return predictions.select("record_id", "true_category", category)


def _tokenize_content_type(content_type: Column) -> Column:
    """Tokenize a content type into its words, major type, and subtype prefix and suffix."""
    major = F.regexp_extract(content_type, r"(\p{L}*)/", 1)
    feature_tokens = tokenize_features(
        major=major,
        tree=F.regexp_extract(content_type, r"/(\p{L}{1,4}[-.])", 1),
        ending=F.right(content_type, F.lit(4)),
        major_and_ending=F.concat(major, F.lit("/"), F.right(content_type, F.lit(4))),
    )
    return F.concat(
        feature_tokens, F.regexp_extract_all(content_type, F.lit(r"[\p{L}\p{N}]+"), 0)
    )


def _record_features() -> dict[str, Column]:
    def log_bucket(column: str, buckets_per_doubling: int) -> Column:
        return F.floor(
            F.log2(F.greatest(column, F.lit(0)) + 1.0) * buckets_per_doubling
        )

    return {
        "extension": F.regexp_extract("path", r"\.([^./]+)\z", 1),
        "folder": F.regexp_extract("path", r"\A/([^/]*)/", 1),
        "host": F.col("host"),
        "subdomain": F.substring_index("host", ".", 1),
        "downlink": log_bucket(DOWNLINK, 2),
        "uplink": log_bucket(UPLINK, 1),
        "code": F.col(REPLY_CODE),
    }


def _build_record_examples(edr: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return each record's ID, tokens, category (if it has exactly one) and training flag."""
    category = F.when(F.size("categories") == 1, F.get("categories", 0))
    is_training = category.isNotNull() & (F.col("record_id") % HOLD_OUT_EVERY != 0)
    return (
        with_categories(edr, lookup)
        .withColumn("host", url_host(F.col(URL)))
        .withColumn(
            "path", F.lower(F.regexp_extract(url_without_scheme(F.col(URL)), "/.*", 0))
        )
        .select(
            "record_id",
            tokenize_features(**_record_features()).alias("tokens"),
            category.alias("true_category"),
            is_training.alias("is_training"),
        )
    )
