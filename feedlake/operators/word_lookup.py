"""Map each word of a text to its value in a lookup table, avoiding a shuffle when the table is small."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    create_map,
    explode,
    from_json,
    get,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_element_at,
)
from pyspark.sql.types import ArrayType, MapType, StringType

from feedlake.functions.text import content_digest
from feedlake.session import materialize

# Tables with up to this many words are inlined in the query plan; larger ones are joined.
MAX_INLINE_WORDS = 20_000
NUM_SALTS = 8


class WordLookup:
    """A lookup table mapping each unique, non-null ``word`` to a non-null ``value``.

    A small table is inlined in the query plan as a constant hash table, which makes the lookup a projection.
    A larger table is joined to the exploded words. Both strategies produce the same rows.
    """

    def __init__(self, table: DataFrame, max_inline_words: int = MAX_INLINE_WORDS):
        self.table = table.select("word", "value")
        entry_json = to_json(create_map("word", "value"))
        entries = self.table.select(F.hash("word"), entry_json).take(
            max_inline_words + 1
        )
        self.is_inline = len(entries) <= max_inline_words
        if self.is_inline:
            # Spark map lookups are linear scans, so hash the words into buckets of about two entries each.
            self._slot_count = len(entries) // 2 + 1
            buckets = [[] for _ in range(self._slot_count)]
            for word_hash, entry in entries:
                buckets[word_hash % self._slot_count].append(entry[1:-1])
            buckets_json = (
                "[" + ",".join("{" + ",".join(bucket) + "}" for bucket in buckets) + "]"
            )
            value_type = self.table.schema["value"].dataType
            self._slots = from_json(
                lit(buckets_json), ArrayType(MapType(StringType(), value_type))
            )

    def attach(self, df: DataFrame, output_col: str, words: Column) -> DataFrame:
        """Add an array column with the value of each word, preserving order. Unknown words map to null."""
        if self.is_inline:
            return df.withColumn(output_col, transform(words, self._value_of))
        if df.isStreaming:
            raise ValueError(
                "a word table this large can be applied to a stream only inside foreachBatch"
            )
        return self._attach_by_join(materialize(df), output_col, words)

    def _value_of(self, word: Column) -> Column:
        return try_element_at(
            get(self._slots, pmod(F.hash(word), lit(self._slot_count))), word
        )

    def _attach_by_join(
        self, df: DataFrame, output_col: str, words: Column
    ) -> DataFrame:
        hashed_df = df.withColumn("_digest", content_digest(words))
        has_words = size(words) > 0
        ordered_values = sort_array(collect_list(struct("position", "value")))["value"]
        # Replicate the lookup table once per salt to spread frequent words across several tasks.
        salted_table = self.table.withColumn(
            "salt", explode(sequence(lit(0), lit(NUM_SALTS - 1)))
        )
        # Deduplicate texts so each is looked up once. Each group below holds the words of one text.
        values_df = materialize(
            hashed_df.select("_digest", words.alias("words"))
            .dropDuplicates(["_digest"])
            .select("_digest", posexplode("words").alias("position", "word"))
            .withColumn("salt", pmod(F.hash("_digest"), lit(NUM_SALTS)))
            .join(salted_table, ["word", "salt"], "left")
            .groupBy("_digest")
            .agg(ordered_values.alias(output_col))
        )
        no_words_df = df.filter(~has_words.eqNullSafe(True)).withColumn(
            output_col, array()
        )
        return (
            hashed_df.filter(has_words)
            .join(values_df, "_digest")
            .select(*df.columns, output_col)
            .unionByName(no_words_df)
        )
