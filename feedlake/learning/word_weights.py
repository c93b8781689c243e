"""Domain-specific sentiment lexicon, learned from review verdicts by ridge regression on article keywords."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit

from feedlake.analytics.keywords import with_keywords
from feedlake.functions.labels import tone
from feedlake.functions.text import full_text
from feedlake.learning.keyword_matrix import KeywordMatrix
from feedlake.schemas import create_empty_df
from feedlake.scoring.reviews import read_labelled_articles
from feedlake.session import materialize, resolve_output_folder
from feedlake.sources.inputs import read_input
from feedlake.sources.table import Table

WORD_WEIGHTS_SCHEMA = {
    "keyword": "string",
    "article_count": "bigint",
    "weight": "double",
}

MAX_ITERATIONS = 500
LOSS_TOLERANCE = 0.005


def learn_word_polarity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Learn one weight per keyword so that an article's summed weights approximate its verdict (1, 0 or -1)."""
    table = Table(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/word_weights",
        WORD_WEIGHTS_SCHEMA,
    )
    table.replace(
        fit_word_weights(
            read_labelled_articles(spark, data_dir),
            read_input(spark, data_dir, "stop_words"),
        )
    )
    return table.read()


def fit_word_weights(
    labelled: DataFrame,
    stop_words: DataFrame,
    l2_penalty: float = 10.0,
    min_articles: int = 5,
) -> DataFrame:
    """Fit ridge regression with no intercept, minimising ``sum(error ** 2) + l2_penalty * sum(weight ** 2)``."""
    target = tone(col("verdict")).cast("double").alias("target")
    examples = materialize(
        with_keywords(labelled, full_text(), stop_words).select("keywords", target)
    )
    vocabulary = materialize(
        examples.select(explode("keywords").alias("keyword"), "target")
        .groupBy("keyword")
        .agg(count("*").alias("article_count"), F.sum("target").alias("target_sum"))
        .filter(col("article_count") >= min_articles)
    )
    if vocabulary.isEmpty():
        return create_empty_df(labelled.sparkSession, WORD_WEIGHTS_SCHEMA)
    return _solve_conjugate_gradient(examples, vocabulary, l2_penalty).select(
        *WORD_WEIGHTS_SCHEMA
    )


def _solve_conjugate_gradient(
    examples: DataFrame, vocabulary: DataFrame, l2_penalty: float
) -> DataFrame:
    """Run conjugate gradient with a diagonal preconditioner, storing each vector as a vocabulary table column.

    The optimality gap is bounded by the squared residual norm divided by ``l2_penalty``. Iteration stops once this
    bound guarantees a relative gap of at most ``LOSS_TOLERANCE``.
    """
    residual = col("residual")
    direction = col("direction")
    weight = col("weight")
    precond_residual = residual / (col("article_count") + l2_penalty)
    initial_loss = examples.agg(F.sum(F.pow("target", 2))).first()[0]
    state = vocabulary.withColumns(
        {"weight": lit(0.0), "direction": lit(0.0), "residual": col("target_sum")}
    )
    matrix = KeywordMatrix(examples)
    previous_rho = 1.0
    for _ in range(MAX_ITERATIONS):
        rho, squared_residual, loss_reduction = state.agg(
            F.sum(residual * precond_residual),
            F.sum(residual * residual),
            F.sum(weight * (col("target_sum") + residual)),
        ).first()
        if squared_residual / l2_penalty <= LOSS_TOLERANCE * (
            initial_loss - loss_reduction
        ):
            return state
        state = state.withColumn(
            "direction", precond_residual + direction * (rho / previous_rho)
        )
        gram_product = matrix.pass_through_articles(
            state.withColumn("value", direction), average=False
        )
        state = materialize(
            state.join(gram_product.select("keyword", "total"), "keyword")
        )
        hessian_product = col("total") + l2_penalty * direction
        step = rho / state.agg(F.sum(direction * hessian_product)).first()[0]
        state = state.withColumns(
            {
                "weight": weight + step * direction,
                "residual": residual - step * hessian_product,
            }
        )
        state, previous_rho = state.drop("total"), rho
    raise RuntimeError(
        f"the word weights did not converge in {MAX_ITERATIONS} iterations"
    )
