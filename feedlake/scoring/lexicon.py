"""Lexicon-based sentiment scoring: a text's score is the mean polarity of its tokens found in the lexicon.

Polarities are summed as fixed-point integers and divided once. The score is therefore the double nearest to the
exact mean: equal means give equal scores, and a mean of exactly 0.1 is never misclassified as positive.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, size

from feedlake.functions.labels import score_to_label
from feedlake.functions.text import tokens
from feedlake.operators.word_lookup import MAX_INLINE_WORDS, WordLookup

TEXT_COLUMNS = ("title", "summary")

# Polarities and modifiers are rounded to four decimal places.
FIXED_POINT_SCALE = 10_000


class LexiconScorer:
    """Scores titles and summaries using a lexicon with ``word`` and ``polarity`` (-1 to 1) columns."""

    # SQL expression for the per-token polarities, based on the looked-up ``_values``, and its fixed-point scale.
    polarities = "_values"
    unit = FIXED_POINT_SCALE

    def __init__(self, lexicon_df: DataFrame, max_inline_words: int = MAX_INLINE_WORDS):
        self._words = WordLookup(self._word_table(lexicon_df), max_inline_words)

    def score(
        self, df: DataFrame, text_cols: tuple[str, ...] = TEXT_COLUMNS
    ) -> DataFrame:
        """Add ``<col>_sentiment_score``, ``_sentiment_label``, ``_token_count`` and ``_match_count`` per text column.

        Column names are matched case-insensitively. A text that is null or has no lexicon matches scores 0.
        """
        for text_col in text_cols:
            df = self._score_text(df, text_col)
        return df

    def score_titles(self, df: DataFrame) -> DataFrame:
        """Add the same columns as ``score``, for the title only."""
        return self._score_text(df, "title")

    def _score_text(self, df: DataFrame, text_col: str) -> DataFrame:
        sum_sql = "aggregate(_matches, 0L, (so_far, polarity) -> so_far + polarity)"
        metrics = {
            f"{text_col}_sentiment_score": expr(
                f"{sum_sql} / (greatest(size(_matches), 1) * {self.unit}D)"
            ),
            f"{text_col}_token_count": size("_values"),
            f"{text_col}_match_count": size("_matches"),
        }
        return (
            self._words.attach(df, "_values", tokens(_find_column(df, text_col)))
            .withColumn("_matches", expr(f"array_compact({self.polarities})"))
            .withColumns(metrics)
            .withColumn(
                f"{text_col}_sentiment_label",
                score_to_label(col(f"{text_col}_sentiment_score")),
            )
            .drop("_values", "_matches")
        )

    def _word_table(self, df: DataFrame) -> DataFrame:
        return df.filter("polarity IS NOT NULL").selectExpr(
            "word", f"{_to_fixed_point_sql('polarity')} AS value"
        )


class ModifierScorer(LexiconScorer):
    """A lexicon scorer that handles negations and intensifiers, such as 'not good' and 'very good'.

    Each token's polarity is multiplied by the ``modifier`` of the preceding token and clamped to [-1, 1].
    """

    unit = FIXED_POINT_SCALE * FIXED_POINT_SCALE
    polarities = f"""
        transform(_values, (word, index) -> CASE WHEN word.polarity IS NOT NULL THEN
            greatest(-{unit}, least({unit}, word.polarity * coalesce(get(_values, index - 1).modifier, {FIXED_POINT_SCALE})))
        END)"""

    def _word_table(self, df: DataFrame) -> DataFrame:
        value = f"struct({_to_fixed_point_sql('polarity')} AS polarity, {_to_fixed_point_sql('modifier')} AS modifier)"
        return df.selectExpr("word", f"{value} AS value")


def _to_fixed_point_sql(column: str) -> str:
    return f"bigint(round({column} * {FIXED_POINT_SCALE}))"


def _find_column(df: DataFrame, name: str) -> str:
    for column in df.columns:
        if column.lower() == name:
            return column
    raise ValueError(
        f"cannot score rows without a {name} column; they have {df.columns}"
    )
