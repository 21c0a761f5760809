"""Look up each word of a text in a table, preserving word order."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

from wordwash.operators.execution import column, evaluate_once, materialize

MAX_BROADCAST_BYTES = 32 << 20
_ENTRY_OVERHEAD_BYTES = 16
_GROUPS_PER_PARTITION = 64


class WordLookup:
    """Lookup table from a unique ``word`` to a ``value`` of any type, for batch or streaming input.

    If its measured size is within ``max_broadcast_bytes``, the table is broadcast to avoid a
    shuffle, and ``look_up`` is a UDF that maps word arrays to value arrays. A larger table is
    joined with the exploded words, which requires a shuffle to regroup them by input row.
    """

    def __init__(
        self, entries: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ):
        self.entries = entries.select("word", "value").dropna()
        entry_bytes = F.octet_length(F.concat("word", F.col("value").cast("string")))
        total_bytes = (
            self.entries.agg(F.sum(entry_bytes + _ENTRY_OVERHEAD_BYTES)).first()[0] or 0
        )
        if total_bytes <= max_broadcast_bytes:
            self.look_up = self._broadcast_function()
        else:
            self.look_up, self.entries = None, materialize(self.entries)

    def attach(self, df: DataFrame, words_col: str, output_col: str) -> DataFrame:
        """Add an array ``output_col`` with the value, or null, for each word in ``words_col``."""
        if self.look_up is not None:
            return evaluate_once(df, output_col, self.look_up(words_col))
        join_fn = self._join_stream if df.isStreaming else self._join_table
        num_words = F.array_size(words_col)
        values = F.when(num_words == 0, F.array()).when(num_words > 0, F.col("_found"))
        return join_fn(df, words_col).withColumn(output_col, values).drop("_found")

    def _broadcast_function(self):
        table = self.entries.toArrow()
        # Each worker deserializes the dictionary when it first loads the broadcast, then caches it.
        word_to_index = {
            word: index for index, word in enumerate(table["word"].to_numpy())
        }
        sc = self.entries.sparkSession.sparkContext
        broadcast_lookup = sc.broadcast(
            (word_to_index, table["value"].combine_chunks())
        )

        @F.arrow_udf(f"array<{self.entries.schema['value'].dataType.simpleString()}>")
        def look_up(word_lists: pa.Array) -> pa.Array:
            vocabulary, values = broadcast_lookup.value
            words = word_lists.values.dictionary_encode()
            matches = pa.array(
                list(map(vocabulary.get, words.dictionary.to_numpy(False))), pa.int32()
            )
            matches = values.take(matches.take(words.indices))
            return pa.ListArray.from_arrays(
                word_lists.offsets, matches, mask=word_lists.is_null()
            )

        return look_up

    def _join_table(self, df: DataFrame, words_col: str) -> DataFrame:
        indexed_df = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
        tokens = indexed_df.select(
            "_row", F.posexplode(words_col).alias("position", "word")
        )
        ordered_values = F.sort_array(F.collect_list(F.struct("position", "value")))[
            "value"
        ]
        grouped = tokens.join(self.entries, "word", "left").groupBy("_row")
        return indexed_df.join(
            grouped.agg(ordered_values.alias("_found")), "_row", "left"
        ).drop("_row")

    def _join_stream(self, df: DataFrame, words_col: str) -> DataFrame:
        """Join a stream's exploded words with the lookup table and regroup them by input row.

        All words of a row are in the same micro-batch, so a stateless grouped map is enough. The
        original columns are carried only on the first word of each row.
        """
        input_cols = df.columns
        fields = [
            StructField(field.name, field.dataType, True, field.metadata)
            for field in df.schema
        ]
        schema = StructType(fields).add(
            "_found", ArrayType(self.entries.schema["value"].dataType)
        )
        arrow_schema = to_arrow_schema(schema)

        def regroup(tokens: pa.Table) -> pa.Table:
            tokens = tokens.sort_by([("_row", "ascending"), ("_position", "ascending")])
            row_starts = np.flatnonzero(
                tokens["_position"].fill_null(0).to_numpy() == 0
            )
            offsets = np.append(row_starts, len(tokens)).astype(np.int32)
            values = pa.ListArray.from_arrays(
                offsets, tokens["_value"].combine_chunks()
            )
            input_rows = tokens.select(input_cols).take(row_starts)
            return input_rows.append_column("_found", values).cast(arrow_schema)

        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        is_first = F.coalesce("_position", F.lit(0)) == 0
        return (
            df.withColumn("_row", F.uuid())
            .select("*", F.posexplode_outer(words_col).alias("_position", "_token"))
            .withColumns({name: F.when(is_first, column(name)) for name in input_cols})
            .join(self.entries.toDF("_token", "_value"), "_token", "left")
            .withColumn(
                "_group",
                F.pmod(F.xxhash64("_row"), num_partitions * _GROUPS_PER_PARTITION),
            )
            .groupBy("_group")
            .applyInArrow(regroup, schema)
        )
